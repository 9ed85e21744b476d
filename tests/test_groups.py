"""Tests for skew-tolerant exact quantiles and top-N per group."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from hirelake.operators.groups import exact_quantiles, top_n_per_group
from tests.support import to_dicts, make_df


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantiles_match_numpy(spark, fraction):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.lognormal(10, 3, 2_000),
        "within one bin": rng.uniform(180_000, 180_001, 300),
        "mostly one value": np.r_[np.full(500, 7.0), rng.normal(7, 5, 100)],
        "far apart": np.array([-1e12, 1e12]),
        "single": np.array([0.0]),
        None: rng.normal(0, 1, 101),
    }
    records = [
        {"name": name, "value": value}
        for name, sample in groups.items()
        for value in [*sample, None]
    ]
    df = make_df(
        spark, {"name": "string", "value": "double"}, [*records, {"name": "only nulls"}]
    )
    result = {
        row["name"]: row
        for row in to_dicts(exact_quantiles(df, ["name"], "value", fraction))
    }
    assert result.keys() == groups.keys()
    for name, sample in groups.items():
        row = result[name]
        assert (row["n"], row["least"], row["greatest"]) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert row["quantile"] == pytest.approx(
            np.quantile(sample, fraction), rel=1e-12
        )


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [col("id")], 50
    ).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
