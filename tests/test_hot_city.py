"""Data skew tests: one city holds nearly all rows, with automatic skew handling disabled."""

from collections import Counter
from statistics import median

import pytest

from staymart.operators import medians
from staymart.operators.diagnostics import mean_median_diagnostics
from tests.rows import make_fact, make_priced_listings, values


def test_uncapped_price_ranking_is_distributed_across_tasks(plain_spark, monkeypatch):
    ranked_dfs = []
    original_rank = medians._ranked_in_bands

    def rank_spy(*args):
        ranked_dfs.append(original_rank(*args))
        return ranked_dfs[-1]

    monkeypatch.setattr(medians, "_ranked_in_bands", rank_spy)
    prices = [20 + 1.37 * i for i in range(6000)]
    rows = [
        *make_priced_listings("2026-06-26", prices),
        *make_priced_listings("2026-06-26", [9.0], city="Birk"),
    ]
    result_df = mean_median_diagnostics(make_fact(plain_spark, rows))
    assert values(result_df, "median_all") == pytest.approx([9.0, median(prices)])

    ranked_rows = (
        ranked_dfs[0].selectExpr("*", "spark_partition_id() as task").collect()
    )
    rows_per_task = Counter(row.task for row in ranked_rows)
    assert (
        rows_per_task.total() > len(prices)
        and max(rows_per_task.values()) < rows_per_task.total() / 4
    )
