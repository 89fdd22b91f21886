"""DuckDB SQL equivalents of the queries in :mod:`wakeline.queries.features`."""

from wakeline.operators.features import DAY_FEATURES
from wakeline.queries.shared_sql import DAY_AGGREGATES, DELIVERIES, VESSEL_DAYS

_NAMES = ", ".join(DAY_FEATURES)
_FILLED = ", ".join(
    f"CAST(coalesce({name}, 0) AS DOUBLE) AS {name}" for name in DAY_FEATURES
)
_SCALED = ", ".join(
    f"max(z_score) FILTER (feature = '{name}') AS {name}" for name in DAY_FEATURES
)


def _unpivot_features(days: str) -> str:
    return f"""SELECT *, coalesce(raw_value, 0) AS value FROM (
        SELECT mmsi, day, unnest({list(DAY_FEATURES)}) AS feature, unnest(range(1, {len(DAY_FEATURES) + 1})) AS place,
            unnest(CAST([{_NAMES}] AS DOUBLE[])) AS raw_value
        FROM {days})"""


_VALUES = f"""{VESSEL_DAYS},
feature_values AS ({_unpivot_features("vessel_days")}),
spreads AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation
    FROM feature_values GROUP BY feature),
scaled AS (
    SELECT *, coalesce((value - mean) / deviation, 0) AS z_score FROM feature_values JOIN spreads USING (feature))"""

FEATURE_VECTORS = f"WITH {VESSEL_DAYS} SELECT mmsi, day, {_FILLED} FROM vessel_days"

STANDARDISED_FEATURES = (
    f"WITH {_VALUES} SELECT mmsi, day, {_SCALED} FROM scaled GROUP BY mmsi, day"
)

FEATURE_STATISTICS = f"""WITH {_VALUES}
SELECT feature, CAST(place AS INTEGER) AS feature_no, count(*) AS row_count,
    count(*) - count(raw_value) AS filled_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value,
    (max(value) - min(value)) / nullif(sum(max(value) - min(value)) OVER (), 0) AS range_share
FROM feature_values GROUP BY feature, place"""

FEATURE_CORRELATIONS = f"""WITH {_VALUES}
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN count(a.deviation * b.deviation) > 0 THEN corr(a.value, b.value) END AS correlation,
    count(*) AS row_count
FROM scaled a JOIN scaled b USING (mmsi, day) WHERE a.place < b.place GROUP BY 1, 2"""

FEATURE_DRIFT = f"""WITH {_VALUES}, {DELIVERIES},
feed_days AS (
    SELECT mmsi, day, {DAY_AGGREGATES} FROM deliveries WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi, day),
sides AS (
    SELECT feature, value, false AS is_new FROM feature_values
    UNION ALL SELECT feature, value, true FROM ({_unpivot_features("feed_days")})),
binned AS (
    SELECT *, len(list_filter([-2, -1, -0.5, 0, 0.5, 1, 2], lambda k: value >= mean + k * deviation)) AS own_bin,
        unnest(range(8)) AS bin
    FROM sides JOIN spreads USING (feature)),
shares AS (
    SELECT feature, bin, deviation, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
        avg(value) FILTER (NOT is_new) AS old_mean, avg(value) FILTER (is_new) AS new_mean,
        (count(*) FILTER (NOT is_new AND own_bin = bin) + 0.5) / (old_count + 4) AS old_share,
        (count(*) FILTER (is_new AND own_bin = bin) + 0.5) / (new_count + 4) AS new_share
    FROM binned GROUP BY feature, bin, deviation)
SELECT feature, old_count, new_count, min(old_mean) AS old_mean, min(new_mean) AS new_mean,
    CASE WHEN deviation > 0 AND new_count > 0 THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS psi
FROM shares GROUP BY feature, deviation, old_count, new_count"""

SIGMA_RULE_FLAGS = f"""WITH {_VALUES}
SELECT mmsi, day, feature, value AS feature_value, z_score FROM scaled WHERE abs(z_score) > 3"""

SIGMA_RULE_EVALUATION = f"""WITH {_VALUES},
labels AS (SELECT mmsi, track_day AS day, max(is_anomaly) AS label FROM day_reviews GROUP BY 1, 2),
days AS (
    SELECT label, max(abs(z_score)) AS largest FROM scaled JOIN labels USING (mmsi, day)
    WHERE label IS NOT NULL GROUP BY mmsi, day, label)
SELECT k, count(*) AS labelled_days,
    count(*) FILTER (largest > k AND label = 1) AS tp, count(*) FILTER (largest > k AND label = 0) AS fp,
    count(*) FILTER (largest <= k AND label = 1) AS fn, count(*) FILTER (largest <= k AND label = 0) AS tn,
    (tp + tn) / labelled_days AS accuracy, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS k FROM days) GROUP BY k"""

VESSEL_BASELINE_DEVIATION = f"""WITH {VESSEL_DAYS}
SELECT mmsi, day, avg_speed, count(*) OVER month_before AS baseline_days,
    CASE WHEN baseline_days >= 7 THEN avg(avg_speed) OVER month_before END AS baseline_mean,
    (avg_speed - baseline_mean) / greatest(0.1, stddev_samp(avg_speed) OVER month_before) AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_unusual
FROM vessel_days WHERE avg_speed IS NOT NULL
WINDOW month_before AS (
    PARTITION BY mmsi ORDER BY day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
