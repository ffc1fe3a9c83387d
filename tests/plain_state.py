"""In-memory reference implementation of the state tables, merging one snapshot at a time."""

from collections import defaultdict

from forecourt.plans.common_sql import VERDICTS
from forecourt.schemas import STATUS_COLUMNS, VEHICLE_ATTRIBUTES
from tests.page_samples import expected_results
from tests.support import read_records, run_sql, write_tables

ACCEPTED_PLANS_SQL = f"""
WITH {VERDICTS}
SELECT staged.*, as_of FROM staged JOIN verdicts USING (run_seq) WHERE verdict = 'accepted'
"""


class ReferenceState:
    """A data folder's initial state with ``snapshots``, pairs of plan rows and date, merged in."""

    def __init__(self, folder, snapshots):
        self.vehicles = {}
        self.offers = defaultdict(dict)
        self.status = {}
        self.store(read_records(folder, "vehicles"), read_records(folder, "offers"))
        for row in read_records(folder, "sale_status"):
            self.status[row["id"]] = (row["crawled_at"], row["is_sold"], row["sold_at"])
        for plans, snapshot_date in snapshots:
            self.merge(plans, snapshot_date)

    def store(self, vehicles, offers):
        for row in vehicles:
            self.vehicles[row["id"]] = {name: row[name] for name in VEHICLE_ATTRIBUTES}
        for row in offers:
            self.offers[row["id"]][row["pc_type"]] = (row["monthly_cost"], row["price"])

    def merge(self, plans, snapshot_date):
        crawl_dates_by_id = defaultdict(list)
        for row in plans:
            crawl_dates_by_id[row["id"]].append(row["crawled_at"])
            self.offers[row["id"]] = {}
        self.store(plans, plans)
        for id, (listed_at, is_sold, _) in self.status.items():
            if is_sold and id in crawl_dates_by_id:
                self.status[id] = (snapshot_date, False, None)
            elif not is_sold and id not in crawl_dates_by_id:
                self.status[id] = (listed_at, True, snapshot_date)
        for id, crawl_dates in crawl_dates_by_id.items():
            self.status.setdefault(id, (min(crawl_dates), False, None))

    def of(self, id):
        return self.vehicles.get(id), self.offers[id], self.status.get(id)

    def rows(self):
        """Return one row per id and plan."""
        return [
            dict(
                zip(STATUS_COLUMNS, (id, *status)),
                pc_type=plan,
                monthly_cost=cost,
                price=price,
            )
            | self.vehicles[id]
            for id, status in self.status.items()
            for plan, (cost, price) in self.offers[id].items()
            if id in self.vehicles
        ]


def accepted_snapshots(folder):
    """Return the plan rows and date of each accepted listings run, keyed and sorted by ``run_seq``."""
    snapshots = {}
    for row in run_sql(folder, ACCEPTED_PLANS_SQL):
        snapshots.setdefault(row["run_seq"], ([], row["as_of"]))[0].append(row)
    return dict(sorted(snapshots.items()))


def accepted_page_snapshots(folder, staging_dir):
    """Return accepted snapshots of the captured pages, staged in the new data folder ``staging_dir``."""
    extracted = expected_results(read_records(folder, "result_pages"))
    audit, runs = extracted["audit_page_runs"], read_records(folder, "crawl_runs")
    valid_run_seqs = {
        run["run_seq"] for run in audit if run["complete"] and not run["rejected"]
    }
    runs = [run | {"complete": run["run_seq"] in valid_run_seqs} for run in runs]
    listings_dir = write_tables(
        staging_dir, listings=extracted["extract_listings"], crawl_runs=runs
    )
    return accepted_snapshots(listings_dir)
