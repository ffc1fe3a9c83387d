"""Tests for the Arrow batch size limit on pages sent to Python, regardless of partition size."""

import pytest

from forecourt.cli import discover_jobs
from forecourt.operators import markup
from forecourt.session import ARROW_BATCH_BYTES_SETTING, step_settings
from tests.page_samples import card, make_page, page_html
from tests.support import make_df


def test_custom_arrow_batch_size_is_preserved(spark):
    with step_settings(spark, {ARROW_BATCH_BYTES_SETTING: "32m"}):
        markup.scan_markup(
            make_df(spark, "result_pages", [make_page(page_html(card()))])
        )
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "32m"
