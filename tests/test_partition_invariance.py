"""Results other than the model fits do not depend on how the input is partitioned."""

import pytest

from coinscope.operators import timeseries
from coinscope.operators.cleaning import distinct_prices
from coinscope.sources.tables import read_table


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_monthly_series_do_not_depend_on_partitioning(spark, sf_small, partitions):
    raw = read_table(spark, sf_small, "daily_prices")
    base = timeseries.monthly_mean_price(distinct_prices(raw))
    other = timeseries.monthly_mean_price(distinct_prices(raw.repartition(partitions)))
    a = sorted((r.coin_id, r.month, r.closes, r.avg_close) for r in base.collect())
    b = sorted((r.coin_id, r.month, r.closes, r.avg_close) for r in other.collect())
    assert [x[:3] for x in a] == [x[:3] for x in b]
    # Sums in another order may differ in the last bits only.
    assert [x[3] for x in a] == pytest.approx([x[3] for x in b], rel=1e-12)
