"""Tests for using a database as the only state store, with runs merged one at a time."""

import re
from datetime import date

import pytest
from forecourt.operators.view import join_state_tables
from forecourt.plans import transfer
from forecourt.plans.dashboard_sql import MAIN_PAGE_ITEMS_SQL, MARKET_OVERVIEW_SQL
from forecourt.sources.database import connect
from tests.page_samples import card
from tests.plain_state import ReferenceState, accepted_page_snapshots
from tests.support import (
    assert_same_rows,
    values,
)


def test_database_ingestion_matches_reference_merge(spark, sample_dir, tmp_path):
    reference_state = ReferenceState(
        sample_dir, accepted_page_snapshots(sample_dir, tmp_path).values()
    )
    assert_same_rows(
        transfer.ingest_pages_to_database(spark, sample_dir), reference_state.rows()
    )
