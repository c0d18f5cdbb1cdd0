"""Jobs over the power grid: networks (``red_distribucion``) and energy transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import station_number
from tessera.operators.constraints import fk_flag, repeated_flag
from tessera.operators.graphs import reach
from tessera.operators.joins import with_endpoints
from tessera.operators.quantifiers import edge_roles
from tessera.operators.ranking import number_rows
from tessera.plans.common import table
from tessera.session import fresh_dir
from tessera.sources.loading import mark, publish_checked
from tessera.sources.readers import read_tables
from tessera.sources.specs import GRID_TABLES, SPECS


def all_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Every energy transfer row and column as stored, repeats included."""
    return table(spark, base, "envia_energia")


ALL_TRANSFERS_SQL = "SELECT numred_envia, numred_recibe, volumen FROM envia_energia"


def transfers_to_shorter_network(spark: SparkSession, base: str) -> DataFrame:
    """Transfers whose sending network is longer than the receiving one.

    The network table joined to both ends of each transfer; transfers with a
    missing end or an unknown length drop out.
    """
    nets = table(spark, base, "red_distribucion").select("numred", "longitudmaxima")
    both = with_endpoints(table(spark, base, "envia_energia"), nets, "numred_envia", "numred_recibe", "numred",
                          ["longitudmaxima"], "envia_", "recibe_")
    both = both.withColumnRenamed("envia_longitudmaxima", "envia_longitud").withColumnRenamed("recibe_longitudmaxima", "recibe_longitud")
    return both.where(F.col("envia_longitud") > F.col("recibe_longitud")).select(
        "numred_envia", "numred_recibe", "volumen", "envia_longitud", "recibe_longitud"
    )


TRANSFERS_TO_SHORTER_NETWORK_SQL = """
SELECT e.numred_envia, e.numred_recibe, e.volumen, s.longitudmaxima AS envia_longitud, r.longitudmaxima AS recibe_longitud
FROM envia_energia e JOIN red_distribucion s ON s.numred = e.numred_envia JOIN red_distribucion r ON r.numred = e.numred_recibe
WHERE s.longitudmaxima > r.longitudmaxima
"""


def transfers_to_shorter_by_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The same transfers, found by a correlated scalar lookup of the receiver's length.

    ``(SELECT longitudmaxima FROM red_distribucion WHERE numred = e.numred_recibe)``
    is written with ``scalar()`` and ``outer()``; Spark decorrelates it into
    a join and raises if a network id were repeated.
    """
    nets = table(spark, base, "red_distribucion")
    edges = table(spark, base, "envia_energia").alias("e")
    senders = nets.select(F.col("numred").alias("_s"), F.col("longitudmaxima").alias("_sender_len"))
    receiver_len = (
        nets.alias("r").where(F.col("r.numred") == F.col("e.numred_recibe").outer()).select("r.longitudmaxima").scalar()
    )
    with_sender = edges.join(senders, F.col("e.numred_envia") == F.col("_s"))
    return with_sender.where(F.col("_sender_len") > receiver_len).select("numred_envia", "numred_recibe", "volumen")


TRANSFERS_TO_SHORTER_BY_LOOKUP_SQL = """
SELECT e.numred_envia, e.numred_recibe, e.volumen FROM envia_energia e JOIN red_distribucion s ON s.numred = e.numred_envia
WHERE s.longitudmaxima > (SELECT r.longitudmaxima FROM red_distribucion r WHERE r.numred = e.numred_recibe)
"""


def network_roles(spark: SparkSession, base: str) -> DataFrame:
    """Whether each network only sends, only receives, does both or neither."""
    nets = table(spark, base, "red_distribucion").select("numred")
    return edge_roles(nets, table(spark, base, "envia_energia"), "numred", "numred_envia", "numred_recibe")


NETWORK_ROLES_SQL = """
SELECT numred, CASE WHEN s AND r THEN 'both' WHEN s THEN 'sends_only' WHEN r THEN 'receives_only' ELSE 'neither' END AS role
FROM (SELECT numred, numred IN (SELECT numred_envia FROM envia_energia) AS s,
             numred IN (SELECT numred_recibe FROM envia_energia) AS r FROM red_distribucion)
"""


def networks_by_station_number(spark: SparkSession, base: str) -> DataFrame:
    """Networks ordered by the number in their station code (descending, nulls
    last), then id; only the id and the position are returned."""
    nets = table(spark, base, "red_distribucion")
    order = [station_number(F.col("enombre")).desc_nulls_last(), F.col("numred").asc()]
    return number_rows(nets.select("numred", "enombre"), order).select("position", "numred")


NETWORKS_BY_STATION_NUMBER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(nullif(regexp_extract(enombre, '^[^-]*-([0-9]+)$', 1), '') AS INTEGER) DESC NULLS LAST, numred) AS BIGINT) AS position,
       numred FROM red_distribucion
"""


def networks_above_station_number(spark: SparkSession, base: str, threshold: int = 5000) -> DataFrame:
    """Networks whose station code carries a number above ``threshold``, read as a number."""
    nets = table(spark, base, "red_distribucion")
    n = station_number(F.col("enombre"))
    return nets.select("numred", "enombre", n.alias("station_number")).where(F.col("station_number") > threshold)


NETWORKS_ABOVE_STATION_NUMBER_SQL = """
SELECT * FROM (SELECT numred, enombre,
  TRY_CAST(nullif(regexp_extract(enombre, '^[^-]*-([0-9]+)$', 1), '') AS INTEGER) AS station_number FROM red_distribucion)
WHERE station_number > 5000
"""


def load_grid_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load networks and transfers with their keys, not-null and sign checks.

    Networks: null id, repeated id, negative length.  Transfers: a null end,
    a repeated (sender, receiver) pair (every row of it), null volume,
    negative volume, then each end naming no network as read.  Self loops
    are allowed.  Published and quarantined rows are written together, to the
    folder ``out`` (a new one by default).
    """
    raw = read_tables(spark, base, GRID_TABLES)
    nets = repeated_flag(raw["red_distribucion"], ["numred"], "_repeated")
    marked = {
        "red_distribucion": mark(nets, SPECS["red_distribucion"].columns, [
            ("key_null", F.col("numred").isNull()),
            ("key_repeated", F.col("_repeated")),
            ("longitudmaxima_negative", F.col("longitudmaxima") < 0),
        ])
    }
    edges = repeated_flag(raw["envia_energia"], ["numred_envia", "numred_recibe"], "_repeated")
    for end in ("numred_envia", "numred_recibe"):
        edges = fk_flag(edges, [end], raw["red_distribucion"], ["numred"], f"_fk_{end}")
    marked["envia_energia"] = mark(edges, SPECS["envia_energia"].columns, [
        ("key_null", F.col("numred_envia").isNull() | F.col("numred_recibe").isNull()),
        ("key_repeated", F.col("_repeated")),
        ("volumen_null", F.col("volumen").isNull()),
        ("volumen_negative", F.col("volumen") < 0),
        ("fk_numred_envia", F.col("_fk_numred_envia")),
        ("fk_numred_recibe", F.col("_fk_numred_recibe")),
    ])
    return publish_checked(spark, marked, out or fresh_dir(spark, "grid_load"))


LOAD_GRID_TABLES_SQL = """
WITH nr AS (SELECT numred FROM red_distribucion WHERE numred IS NOT NULL GROUP BY numred HAVING count(*) > 1),
er AS (SELECT numred_envia, numred_recibe FROM envia_energia WHERE numred_envia IS NOT NULL AND numred_recibe IS NOT NULL
       GROUP BY ALL HAVING count(*) > 1),
q AS (
  SELECT 'red_distribucion' AS t, count(*) AS n,
    count(*) FILTER (WHERE numred IS NULL OR numred IN (SELECT numred FROM nr) OR longitudmaxima < 0) AS bad FROM red_distribucion
  UNION ALL SELECT 'envia_energia', count(*), count(*) FILTER (WHERE numred_envia IS NULL OR numred_recibe IS NULL
    OR (numred_envia, numred_recibe) IN (SELECT (numred_envia, numred_recibe) FROM er)
    OR volumen IS NULL OR volumen < 0
    OR numred_envia NOT IN (SELECT numred FROM red_distribucion WHERE numred IS NOT NULL)
    OR numred_recibe NOT IN (SELECT numred FROM red_distribucion WHERE numred IS NOT NULL)) FROM envia_energia
)
SELECT t AS table_name, n AS rows_in, n - bad AS rows_published, bad AS rows_quarantined FROM q
"""


def stations_heading_two_way_networks(spark: SparkSession, base: str) -> DataFrame:
    """Stations heading at least one network that both sends and receives energy."""
    roles = network_roles(spark, base).where(F.col("role") == "both")
    nets = table(spark, base, "red_distribucion").select("numred", "enombre")
    return nets.join(roles, "numred", "left_semi").select("enombre").distinct()


STATIONS_HEADING_TWO_WAY_NETWORKS_SQL = """
SELECT DISTINCT enombre FROM red_distribucion
WHERE numred IN (SELECT numred_envia FROM envia_energia) AND numred IN (SELECT numred_recibe FROM envia_energia)
"""


def isolated_networks_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Per station, the number of networks it heads that neither send nor receive."""
    roles = network_roles(spark, base).where(F.col("role") == "neither")
    nets = table(spark, base, "red_distribucion").select("numred", "enombre")
    return nets.join(roles, "numred", "left_semi").groupBy("enombre").agg(F.count(F.lit(1)).alias("num_isolated"))


ISOLATED_NETWORKS_PER_STATION_SQL = """
SELECT enombre, count(*) AS num_isolated FROM red_distribucion
WHERE numred NOT IN (SELECT numred_envia FROM envia_energia) AND numred NOT IN (SELECT numred_recibe FROM envia_energia)
GROUP BY enombre
"""


def transfers_to_least_supplied_station(spark: SparkSession, base: str) -> DataFrame:
    """Transfers into the networks of the station that receives the least energy.

    A station's supply is the total known volume received by the networks it
    heads; stations receiving nothing are not ranked.  Every station tied at
    the minimum counts, and every transfer into one of its networks is
    listed (repeated transfers each once per row).
    """
    nets = table(spark, base, "red_distribucion").select("numred", "enombre")
    edges = table(spark, base, "envia_energia")
    received = edges.where(F.col("volumen").isNotNull()).join(nets, F.col("numred_recibe") == F.col("numred"))
    supply = received.groupBy("enombre").agg(F.sum("volumen").alias("supply"))
    least = supply.where(F.col("supply") == supply.agg(F.min("supply")).scalar()).select("enombre")
    targets = nets.join(least, "enombre", "left_semi").select(F.col("numred").alias("numred_recibe"))
    return edges.join(targets, "numred_recibe", "left_semi").select("numred_envia", "numred_recibe", "volumen")


TRANSFERS_TO_LEAST_SUPPLIED_STATION_SQL = """
WITH s AS (SELECT n.enombre, sum(e.volumen) AS supply FROM envia_energia e JOIN red_distribucion n ON n.numred = e.numred_recibe
           WHERE e.volumen IS NOT NULL GROUP BY n.enombre)
SELECT e.numred_envia, e.numred_recibe, e.volumen FROM envia_energia e
WHERE e.numred_recibe IN (SELECT numred FROM red_distribucion WHERE enombre IN (
  SELECT enombre FROM s WHERE supply <= ALL (SELECT supply FROM s)))
"""


def network_reach(spark: SparkSession, base: str, seed: int | None = None) -> DataFrame:
    """Every network that energy from ``seed`` can reach, with the fewest transfers needed.

    By default the seed is the network that sends to the most different others
    (the lowest number among ties).
    """
    sent = table(spark, base, "envia_energia")
    if seed is None:
        others = F.count_distinct(F.when(F.col("numred_envia") != F.col("numred_recibe"), F.col("numred_recibe")))
        start = sent.groupBy("numred_envia").agg(others.alias("n")).orderBy(F.desc("n"), "numred_envia").limit(1).select("numred_envia").scalar()
    else:
        start = F.lit(seed)
    return reach(sent, "numred_envia", "numred_recibe", start).select(F.col("node").alias("numred"), F.col("steps").alias("transfers"))


NETWORK_REACH_SQL = """
WITH RECURSIVE seed AS (
  SELECT numred_envia AS numred FROM envia_energia GROUP BY numred_envia
  ORDER BY count(DISTINCT numred_recibe) FILTER (WHERE numred_recibe <> numred_envia) DESC, numred_envia LIMIT 1
),
walk AS (
  SELECT numred, 0 AS transfers FROM seed
  UNION
  SELECT e.numred_recibe, w.transfers + 1 FROM walk w JOIN envia_energia e ON e.numred_envia = w.numred WHERE w.transfers < 60
)
SELECT numred, CAST(min(transfers) AS BIGINT) AS transfers FROM walk GROUP BY numred
"""


def net_energy_senders(spark: SparkSession, base: str) -> DataFrame:
    """Networks that send more energy than they receive; a transfer to oneself counts on both sides."""
    transfers = table(spark, base, "envia_energia")
    sides = transfers.select(F.col("numred_envia").alias("numred"), F.col("volumen").alias("sent"), F.lit(0).cast("decimal(6,0)").alias("received")).unionByName(
        transfers.select(F.col("numred_recibe").alias("numred"), F.lit(0).cast("decimal(6,0)").alias("sent"), F.col("volumen").alias("received")))
    totals = sides.groupBy("numred").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(16,0)").alias(c) for c in ("sent", "received")])
    return table(spark, base, "red_distribucion").select("numred", "enombre").join(totals.where("sent > received"), "numred")


NET_ENERGY_SENDERS_SQL = """
SELECT * FROM (SELECT numred, enombre,
  CAST(coalesce((SELECT sum(volumen) FROM envia_energia WHERE numred_envia = numred), 0) AS DECIMAL(16,0)) AS sent,
  CAST(coalesce((SELECT sum(volumen) FROM envia_energia WHERE numred_recibe = numred), 0) AS DECIMAL(16,0)) AS received FROM red_distribucion)
WHERE sent > received
"""
