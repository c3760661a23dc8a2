"""Pooled and single-asset regimes, phases, venues and interest scales, checked
against laws and plain Python on the sample tables and on rows made up here."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from statistics import correlation

import pytest

from coinscope.operators import venues
from coinscope.operators.interest import cross_term_interest, interest_gap_fill, rescale_exports
from coinscope.operators.regimes import nearest_regime
from coinscope.plans import prices, quality, regimes, survey


def test_pooled_regimes_share_one_model(spark, sf_mid):
    rows = regimes.pooled_regimes(spark, sf_mid).collect()
    features = regimes.feature_vectors(spark, sf_mid).collect()
    assert Counter((r.coin_id, r.month, r.f_price, r.f_interest) for r in rows) == Counter(tuple(r) for r in features)
    centres = {r.cluster: (r.centre_price, r.centre_interest) for r in rows}
    assert sorted(centres) == list(range(4)) and [centres[i] for i in range(4)] == sorted(centres.values())

    def distance(r, c):
        return (r.f_price - c[0]) ** 2 + (r.f_interest - c[1]) ** 2

    for r in rows:
        assert distance(r, centres[r.cluster]) <= min(distance(r, c) for c in centres.values()) * (1 + 1e-6) + 1e-9
    mean = [sum(r[i] for r in rows) / len(rows) for i in (2, 3)]
    total = sum(distance(r, centres[r.cluster]) for r in rows)
    assert total <= 0.5 * sum(distance(r, mean) for r in rows)
    means = {}
    for c in centres:
        own = [r for r in rows if r.cluster == c]
        means[c] = [sum(r[i] for r in own) / len(own) for i in (2, 3)]
    assert sum(distance(r, means[r.cluster]) for r in rows) >= 0.99 * total


def test_one_asset_equals_the_full_run(spark, sf_mid):
    ids = prices.coins_with_symbol(spark, sf_mid, " zrb ")
    alone = regimes.single_asset_analysis(spark, sf_mid)
    full = regimes.market_regimes(spark, sf_mid).where(f"coin_id IN ({', '.join(map(str, ids))})")
    key = ["coin_id", "month", "interest", "cluster", "regime"]
    assert alone.count() > 0
    assert sorted(map(tuple, alone.select(*key).collect())) == sorted(map(tuple, full.select(*key).collect()))
    one = regimes.market_regimes(spark, sf_mid, coin_ids=[1])
    assert "EqualTo(coin_id,1)" in one._jdf.queryExecution().toString()
    assert regimes.single_asset_analysis(spark, sf_mid, symbol="no such coin").collect() == []
    report = regimes.single_asset_report(spark, sf_mid)
    assert sum(r.periods for r in report["regime_sizes"].collect()) == alone.count()
    assert report["january_closes"].count() > 0


def test_regime_runs_and_later_prices(spark, sf_mid):
    months = defaultdict(set)
    for r in regimes.regimes_fixed_start(spark, sf_mid).collect():
        months[r.coin_id, r.cluster].add(r.month)
    runs = regimes.regime_duration(spark, sf_mid).collect()
    lengths = Counter()
    for r in runs:
        assert r.months == (r.end_month.year - r.start_month.year) * 12 + r.end_month.month - r.start_month.month + 1
        lengths[r.coin_id, r.cluster] += r.months
    assert sorted((c, n) for (c, _), n in lengths.items()) == sorted((c, len(m)) for (c, _), m in months.items())
    forward = regimes.regime_forward_returns(spark, sf_mid).collect()
    assert Counter((r.coin_id, r.cluster) for r in forward) == {k: 3 for k in lengths}
    price = {(r.coin_id, r.month): r.avg_close for r in prices.monthly_mean_price(spark, sf_mid).collect()}
    named = {(r.coin_id, r.cluster, r.month) for r in regimes._regime_months(spark, sf_mid).collect()}
    for r in forward:
        changes = []
        for coin, cluster, month in named:
            if (coin, cluster) == (r.coin_id, r.cluster):
                n = month.year * 12 + month.month - 1 + r.horizon
                later = price.get((coin, dt.date(n // 12, n % 12 + 1, 1)))
                if later is not None and price[coin, month] > 0:
                    changes.append(later / price[coin, month] - 1)
        assert r.months == len(changes)
        if changes:
            assert r.mean_change == pytest.approx(sum(changes) / len(changes))
            assert r.share_up == pytest.approx(sum(c > 1e-12 for c in changes) / len(changes))


def _venue_lines(spark, closes):
    """Made-up lines: (venue, day of January 2024, close)."""
    rows = [(f"{v}/a.csv", n, v, 1, f"2024-01-{d:02}", str(c), dt.datetime(2024, 2, 1)) for n, (v, d, c) in enumerate(closes)]
    return spark.createDataFrame(rows, "source_file string, line_no long, venue string, coin_id long, quoted_at string, close string, ingested_at timestamp_ntz")


def test_the_venue_that_moves_first_leads(spark):
    moves = [0.1, -0.2, 0.3, 0.05, -0.1, 0.2, -0.25, 0.15, 0.4, -0.3, 0.12, 0.07]
    closes, a, b = [], 100.0, 100.0
    for day, (now, before) in enumerate(zip(moves, [0.0, *moves], strict=False), 1):
        a, b = a * (1 + now), b * (1 + before)
        closes += [("alpha", day, a), ("beta", day, b), ("beta", day, b)]
    rows = {r.lag: r for r in venues.venue_lead_lag(_venue_lines(spark, [*closes, ("gamma", 20, 1)])).collect()}
    assert sorted(rows) == list(range(-3, 4)) and {r.leader for r in rows.values()} == {"alpha"}
    assert rows[1].correlation == pytest.approx(1.0) and rows[1].pairs == 10
    same_day = list(zip(moves[1:], moves, strict=False))
    assert rows[0].correlation == pytest.approx(correlation(*zip(*same_day, strict=True)))


def _price_lines(spark, closes):
    """Made-up lines: (file, day of January 2024, close)."""
    rows = [(f, n, 1, f"2024-01-{d:02}", str(c), dt.datetime(2024, 2, 1)) for n, (f, d, c) in enumerate(closes)]
    return spark.createDataFrame(rows, "source_file string, line_no long, coin_id long, quoted_at string, close string, ingested_at timestamp_ntz")


def test_consensus_spread_and_outliers_of_files(spark):
    closes = [("a", 1, 10), ("b", 1, 12), ("a", 2, 10), ("b", 2, 11), ("c", 2, 30), ("a", 3, 1), ("b", 3, 2), ("c", 3, 4), ("d", 3, 9)]
    closes += [("a", 4, -5), ("b", 4, -5), ("c", 4, -1), ("a", 5, 7)]
    daily = venues.file_day_closes(_price_lines(spark, closes))
    consensus = {r.date.day: r for r in venues.consensus_close(daily).collect()}
    middle = {1: 11.0, 2: 11.0, 3: 3.0, 4: -5.0, 5: 7.0}
    assert {d: next(v for k, v in r.asDict().items() if "consensus" in k or k == "close") for d, r in consensus.items()} == middle
    spread = {r.date.day: (r.files, r.min_close, r.max_close) for r in venues.venue_spread(daily).collect()}
    assert spread[1] == (2, 10.0, 12.0) and spread[3] == (4, 1.0, 9.0)
    flagged = {(r.source_file, r.date.day) for r in venues.outlier_closes(daily, 0.2).collect()}
    by_day = defaultdict(list)
    for f, d, c in closes:
        by_day[d].append((f, float(c)))
    want = {(f, d) for d, rows in by_day.items() if len(rows) >= 3 and middle[d] > 0 for f, c in rows if abs(c / middle[d] - 1) > 0.2}
    assert flagged == want and flagged


def _exports(spark, exports):
    """Made-up clean lines: {file: (fetch day, {(term, year): interest})}."""
    rows = [
        (f, t, "BR", dt.date(y, 1, 1), float(v), dt.datetime(2024, 1, day)) for f, (day, points) in exports.items() for (t, y), v in points.items()
    ]
    return spark.createDataFrame(rows, "export_file string, term string, geo string, month date, interest double, fetched_at timestamp_ntz")


def test_exports_are_linked_through_others(spark):
    lines = _exports(
        spark,
        {
            "old": (1, {("t", 2010): 80, ("t", 2011): 40}),
            "middle": (2, {("t", 2011): 20, ("t", 2012): 10}),
            "new": (3, {("t", 2012): 5, ("t", 2013): 100}),
            "apart": (1, {("t", 2001): 7}),
        },
    )
    found = {r.month.year: (r.interest, r.source) for r in rescale_exports(lines, lines).collect()}
    assert found == {2010: (20.0, "rescaled"), 2011: (10.0, "rescaled"), 2012: (5.0, "current"), 2013: (100.0, "current")}


def test_terms_are_compared_through_an_anchor(spark):
    lines = _exports(
        spark,
        {
            "one": (1, {("anchor", 2020): 100, ("x", 2020): 50}),
            "two": (2, {("anchor", 2020): 10, ("y", 2020): 100}),
            "three": (3, {("y", 2020): 50, ("z", 2020): 1}),
            "alone": (3, {("w", 2020): 9}),
        },
    )
    assert {r.term: r.interest for r in cross_term_interest(lines).collect()} == {"anchor": 100.0, "x": 50.0, "y": 1000.0, "z": 20.0, "w": None}


@pytest.mark.parametrize("scale", [cross_term_interest, lambda lines: rescale_exports(lines, lines), interest_gap_fill])
def test_values_of_exports_are_never_broadcast(spark, scale):
    """A table of values may be small on disk and yet not fit the driver."""
    lines = _exports(spark, {"old": (1, {("t", 2010): 80, ("t", 2011): 40}), "new": (2, {("t", 2011): 20})})
    df = scale(lines)
    df.collect()
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_profile_beside_the_market(spark, sf_mid):
    rows = survey.investor_profile_vs_market(spark, sf_mid).collect()
    estimates = survey.profile_estimate(spark, sf_mid).where("geo = 'BR'").count()
    assets = {r.coin_id for r in rows}
    assert len(rows) == estimates * len(assets) and assets
    at = {(r.survey, r.dimension, r.segment, r.coin_id, r.year): r for r in rows}
    for key, r in at.items():
        last = at.get((*key[:4], r.year - 1))
        if last is None:
            assert r.share_change is None
            continue
        for value, change in (("share", "share_change"), ("interest", "interest_change")):
            both = r[value] is not None and last[value] is not None
            assert r[change] == (pytest.approx(r[value] - last[value]) if both else None)
        if r.avg_close is not None and (last.avg_close or 0) > 0:
            assert r.price_change == pytest.approx(r.avg_close / last.avg_close - 1)


def test_nearest_regime_breaks_ties_downwards(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (1, 5.0, 0.0), (1, 9.0, 1.0), (2, 1.0, 1.0)], "coin_id long, f_price double, f_interest double")
    centres = spark.createDataFrame([(1, 1, 10.0, 0.0), (1, 0, 0.0, 0.0)], "coin_id long, cluster int, centre_price double, centre_interest double")
    assert [r.cluster for r in nearest_regime(rows, centres).orderBy("coin_id", "f_price").collect()] == [0, 0, 1, None]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (regimes.monthly_feature_panel, 1),
        (regimes.price_interest_correlation, 1),
        (regimes.interest_lead_lag, 1),
        (quality.daily_gap_fill, 1),
        (quality.coin_coverage_summary, 1),
        (quality.stage_row_counts, 2),
    ],
)
def test_price_lines_are_scanned_once(spark, sf_small, job, scans):
    plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("ingested_at" in line and "quoted_at" in line for line in plan.splitlines() if "Relation [" in line) == scans


def test_every_pair_of_venues_is_compared(spark, sf_mid):
    found = {(r.coin_id, r.venue_a, r.venue_b) for r in quality.venue_lead_lag(spark, sf_mid).collect()}
    days = defaultdict(lambda: defaultdict(set))
    table = spark.read.parquet(f"{sf_mid}/venue_prices.parquet")
    for r in venues.venue_returns(table).collect():
        days[r.coin_id][r.venue].add(r.date)
    near = {
        (coin, *sorted(pair))
        for coin, by_venue in days.items()
        for pair in combinations(by_venue, 2)
        if any(abs((a - b).days) <= 3 for a in by_venue[pair[0]] for b in by_venue[pair[1]])
    }
    assert found == near
