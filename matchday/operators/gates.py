"""When the gates are busiest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.datetimes import with_clean_datetime
from matchday.functions.labels import label_key
from matchday.functions.sqltext import clean_cte_sql, label_key_sql


def gate_arrival_peaks(scans: DataFrame, products: DataFrame, minutes: int = 15) -> DataFrame:
    """The busiest ``minutes`` of each gate at each match, starting at any second.

    Returns ``product_id, gate, scans, untimed, peak_scans, peak_start``. Redelivered scans count
    once; scans without a readable time count in ``scans`` and ``untimed`` only. Scans are added up
    per second before anything is compared, so a gate's work is bounded by the seconds it is open.
    """
    matches = products.filter(F.col("product_type") == "Match").select("product_id").distinct()
    at_matches = scans.select("scan_id", "product_id", "gate", "scanned_at").join(F.broadcast(matches), "product_id", "left_semi")
    timed = with_clean_datetime(at_matches, "scanned_at", "_at").select("scan_id", "product_id", label_key("gate").alias("gate"), "_at")
    per_second = timed.dropDuplicates(["scan_id"]).groupBy("product_id", "gate", "_at").agg(F.count(F.lit(1)).alias("_n"))
    # Seconds since 1970 from the parts of the zone-less time, so that no time zone applies.
    second = F.unix_date(F.to_date("_at")).cast("long") * 86400 + F.hour("_at") * 3600 + F.minute("_at") * 60 + F.second("_at")
    ahead = Window.partitionBy("product_id", "gate").orderBy("_second").rangeBetween(0, minutes * 60 - 1)
    known = F.col("_at").isNotNull()
    counted = per_second.withColumn("_second", second).withColumn("_window", F.when(known, F.sum("_n").over(ahead)))
    # Of equal peaks the earliest: the smallest negated count, then the smallest time.
    peak = F.min(F.when(known, F.struct((-F.col("_window")).alias("n"), F.col("_at").alias("at"))))
    gates = counted.groupBy("product_id", "gate").agg(F.sum("_n").alias("scans"), F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("untimed"), peak.alias("_peak"))
    return gates.select("product_id", "gate", "scans", "untimed", F.coalesce(-F.col("_peak.n"), F.lit(0)).alias("peak_scans"), F.col("_peak.at").alias("peak_start"))


#: Reference SQL (DuckDB, tables registered as views under their names): every scan opens a window of
#: its own.
GATE_ARRIVAL_PEAKS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS _rid, * FROM (SELECT DISTINCT * FROM access_scan)), {clean_cte_sql("s", "scanned_at")},
t AS (
  SELECT scan_id, product_id, {label_key_sql("gate")} AS gate, ts FROM s LEFT JOIN c_best USING (_rid)
  WHERE product_id IN (SELECT product_id FROM product_catalogue WHERE product_type = 'Match')
),
w AS (
  SELECT a.product_id, a.gate, a.scan_id, a.ts, COUNT(*) AS n FROM t a JOIN t b
  ON a.product_id = b.product_id AND a.gate IS NOT DISTINCT FROM b.gate AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 15 MINUTE GROUP BY ALL
),
p AS (SELECT product_id, gate, n, ts, row_number() OVER (PARTITION BY product_id, gate ORDER BY n DESC, ts) AS r FROM w)
SELECT t.product_id, t.gate, COUNT(*) AS scans, COUNT(*) FILTER (WHERE t.ts IS NULL) AS untimed,
  COALESCE(any_value(p.n), 0) AS peak_scans, any_value(p.ts) AS peak_start
FROM t LEFT JOIN p ON p.r = 1 AND p.product_id = t.product_id AND p.gate IS NOT DISTINCT FROM t.gate GROUP BY 1, 2
"""
