"""Typed tables from message bodies: order lines, order and payment totals, device load.

Producers publish a message again under its ``message_id`` when they miss the
broker's answer, so totals count only the first delivery of each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from msglog.functions import decode as D
from msglog.functions.bodies import integer_at, number_at, read_object, text_value
from msglog.operators.dedupe import distinct_messages
from msglog.operators.ranges import select_queue
from msglog.plans.common import DECODED_SQL, envelopes
from msglog.session import work_dir

ORDER_FIELDS = (
    "order_id: bigint, customer: variant, currency: variant, "
    "lines: array<struct<sku: variant, qty: bigint, price: double>>"
)
ORDER_LINE_SCHEMA = (
    "offset bigint, line int, order_id bigint, customer string, currency string, sku string, qty bigint, "
    "price double, receiveTimestamp timestamp"
)
SETTLED, REFUNDED = "payments.settled", "payments.refunded"
HOUR_MS = 3_600_000


def order_body(text: Column) -> Column:
    """An order's fields as a struct; NULL when any field is missing or of another type."""
    read = read_object(text, ORDER_FIELDS)
    lines = F.transform(read["lines"], lambda e: F.struct(text_value(e["sku"]).alias("sku"), e["qty"].alias("qty"), e["price"].alias("price")))
    order = F.struct(
        read["order_id"].alias("order_id"), text_value(read["customer"]).alias("customer"),
        text_value(read["currency"]).alias("currency"), lines.alias("lines"),
    )
    whole = F.forall(lines, lambda e: e["sku"].isNotNull() & e["qty"].isNotNull() & e["price"].isNotNull())
    fits = order["order_id"].isNotNull() & order["customer"].isNotNull() & order["currency"].isNotNull() & whole
    return F.when(fits, order)


def land_order_lines(envelope: DataFrame, path: str) -> None:
    """Write one row per order line, and the raw messages whose body is no order, in one pass.

    They lie below ``outcome=line`` and ``outcome=quarantined``.
    """
    orders = distinct_messages(select_queue(envelope, "orders")).withColumn("order", order_body(D.body_text(on_bad_body="null")))
    fits, raw = F.col("order").isNotNull(), [c for c in envelope.columns if c != "offset"]
    lines = orders.select("*", F.posexplode_outer("order.lines").alias("at", "item")).where(~fits | F.col("at").isNotNull())
    lines.select(
        F.when(fits, "line").otherwise("quarantined").alias("outcome"), "offset", (F.col("at") + 1).alias("line"),
        "order.order_id", "order.customer", "order.currency", "item.*", F.when(fits, D.receive_timestamp()).alias("receiveTimestamp"),
        *[F.when(~fits, F.col(c)).alias(c) for c in raw],
    ).write.mode("overwrite").partitionBy("outcome").parquet(path)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The orders queue as one typed row per order line; other bodies go to a quarantine."""
    path = f"{work_dir(spark, 'order-lines')}/rows"
    land_order_lines(envelopes(spark, folder), path)
    lines = StructType.fromDDL(ORDER_LINE_SCHEMA)
    return spark.read.schema(f"{ORDER_LINE_SCHEMA}, outcome string").parquet(path).where("outcome = 'line'").select(*lines.names)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Drop copies of an offset and producers' retries: the smallest offset of a ``message_id`` stays.

    ``rows`` has stream, offset, message_id and small values taken from the message.
    """
    alone = F.when(F.col("message_id").isNull(), F.col("offset"))
    values = F.struct(*[c for c in rows.columns if c not in ("stream", "message_id")])
    first = rows.groupBy("stream", "message_id", alone.alias("_alone")).agg(F.min_by(values, "offset").alias("_first"))
    return first.select("stream", "_first.*")


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order and currency: the value ordered, settled and refunded."""
    env = envelopes(spark, folder)
    text, message_id = D.body_text(on_bad_body="null"), D.header("message_id").alias("message_id")
    orders = first_deliveries(select_queue(env, "orders").select("stream", "offset", message_id, order_body(text).alias("order")))
    latest = orders.where(F.col("order").isNotNull()).groupBy("order.order_id").agg(F.max_by("order", "offset").alias("order"))
    total = F.aggregate("order.lines", F.lit(0.0), lambda sum_, e: sum_ + e["qty"] * e["price"])
    ordered = latest.select("order_id", F.upper("order.currency").alias("currency"), total.alias("ordered"),
                            F.lit(0.0).alias("settled"), F.lit(0.0).alias("refunded"))
    payments = first_deliveries(select_queue(env, "payments").select(
        "stream", "offset", message_id, D.routing_key().alias("key"),
        read_object(text, "order_id: bigint, amount: double, currency: variant").alias("paid")))
    amount = F.col("paid.amount")
    paid = payments.where(F.col("key").isin(SETTLED, REFUNDED)).select(
        "paid.order_id", F.upper(text_value(F.col("paid.currency"))).alias("currency"), F.lit(0.0).alias("ordered"),
        F.when(F.col("key") == SETTLED, amount).otherwise(amount * 0).alias("settled"),
        F.when(F.col("key") == REFUNDED, amount).otherwise(amount * 0).alias("refunded"),
    ).dropna()
    return ordered.unionByName(paid).groupBy("order_id", "currency").agg(
        *[F.sum(c).alias(c) for c in ("ordered", "settled", "refunded")])


def telemetry_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly processor load per device, from single readings and from batches of samples."""
    read = read_object(D.body_text(on_bad_body="null"), "device: variant, cpu: double, batch: array<variant>")
    samples = F.transform(read["batch"], lambda e: F.struct(integer_at(e, "$.t").alias("t"), number_at(e, "$.cpu").alias("cpu")))
    single = F.array(F.struct(F.col("timestamp_ms").alias("t"), read["cpu"].alias("cpu")))
    rows = select_queue(envelopes(spark, folder), "telemetry").select(
        "stream", "offset", D.header("message_id").alias("message_id"), text_value(read["device"]).alias("device"),
        F.concat(single, F.coalesce(samples, F.array().cast("array<struct<t:bigint,cpu:double>>"))).alias("readings"))
    readings = first_deliveries(rows).where(F.col("device").isNotNull()).select("device", F.inline("readings")).dropna()
    hour = F.timestamp_millis(F.floor(F.col("t") / HOUR_MS) * HOUR_MS)
    return readings.groupBy("device", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("cpu").alias("mean_cpu"), F.max("cpu").alias("max_cpu"))


# DuckDB: a JSON value's type, and the parts of an order that fits.
_INTEGER = "('BIGINT', 'UBIGINT')"
_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_OBJECT_SQL = "coalesce(CASE WHEN json_valid(body_text) THEN json_type(body_text) END = 'OBJECT', false)"


def _integer_sql(json: str, key: str) -> str:
    return f"(json_type({json}, '$.{key}') IN {_INTEGER} AND TRY_CAST(json_extract_string({json}, '$.{key}') AS BIGINT) IS NOT NULL)"


_FITS_SQL = f"""
  {_OBJECT_SQL} AND coalesce({_integer_sql('body_text', 'order_id')} AND json_type(body_text, '$.customer') = 'VARCHAR'
  AND json_type(body_text, '$.currency') = 'VARCHAR' AND json_type(body_text, '$.lines') = 'ARRAY'
  AND coalesce(list_bool_and(list_transform(CAST(json_extract(body_text, '$.lines') AS JSON[]), lambda e:
    coalesce(json_type(e, '$.sku') = 'VARCHAR' AND {_integer_sql('e', 'qty')} AND json_type(e, '$.price') IN {_NUMBER}, false))), true), false)
"""

_ORDERS_SQL = f"""
SELECT "offset", headers, receiveTimestamp, CASE WHEN {_FITS_SQL} THEN body_text END AS body
FROM ({DECODED_SQL}) WHERE stream = 'orders'
"""

ORDER_LINES_SQL = f"""
SELECT "offset", i AS line, CAST(json_extract_string(body, '$.order_id') AS BIGINT) AS order_id,
       json_extract_string(body, '$.customer') AS customer, json_extract_string(body, '$.currency') AS currency,
       json_extract_string(item, '$.sku') AS sku, CAST(json_extract_string(item, '$.qty') AS BIGINT) AS qty,
       CAST(json_extract_string(item, '$.price') AS DOUBLE) AS price, receiveTimestamp
FROM (SELECT *, unnest(CAST(json_extract(body, '$.lines') AS JSON[])) AS item,
             unnest(range(1, json_array_length(body, '$.lines')::BIGINT + 1)) AS i
      FROM ({_ORDERS_SQL}) WHERE body IS NOT NULL)
"""

_FIRST_SQL = """
QUALIFY headers['message_id'] IS NULL OR row_number() OVER (PARTITION BY headers['message_id'] ORDER BY "offset") = 1
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT * FROM ({_ORDERS_SQL}) {_FIRST_SQL}),
latest AS (SELECT * FROM o WHERE body IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY CAST(json_extract_string(body, '$.order_id') AS BIGINT) ORDER BY "offset" DESC) = 1),
p AS (SELECT * FROM ({DECODED_SQL}) WHERE stream = 'payments' {_FIRST_SQL}),
paid AS (SELECT *, CAST(json_extract_string(body_text, '$.amount') AS DOUBLE) AS amount FROM p
         WHERE routingKey IN ('{SETTLED}', '{REFUNDED}') AND {_OBJECT_SQL} AND {_integer_sql('body_text', 'order_id')}
           AND json_type(body_text, '$.amount') IN {_NUMBER} AND json_type(body_text, '$.currency') = 'VARCHAR'),
both_sides AS (
  SELECT CAST(json_extract_string(body, '$.order_id') AS BIGINT) AS order_id, upper(json_extract_string(body, '$.currency')) AS currency,
         coalesce(list_sum(list_transform(CAST(json_extract(body, '$.lines') AS JSON[]), lambda e:
           CAST(json_extract_string(e, '$.qty') AS DOUBLE) * CAST(json_extract_string(e, '$.price') AS DOUBLE))), 0) AS ordered,
         0 AS settled, 0 AS refunded FROM latest
  UNION ALL
  SELECT CAST(json_extract_string(body_text, '$.order_id') AS BIGINT), upper(json_extract_string(body_text, '$.currency')), 0,
         CASE WHEN routingKey = '{SETTLED}' THEN amount ELSE 0 END, CASE WHEN routingKey = '{REFUNDED}' THEN amount ELSE 0 END FROM paid)
SELECT order_id, currency, CAST(sum(ordered) AS DOUBLE) AS ordered, CAST(sum(settled) AS DOUBLE) AS settled,
       CAST(sum(refunded) AS DOUBLE) AS refunded FROM both_sides GROUP BY 1, 2
"""

TELEMETRY_ROLLUP_SQL = f"""
WITH m AS (SELECT * FROM (SELECT * FROM ({DECODED_SQL}) WHERE stream = 'telemetry' {_FIRST_SQL})
           WHERE {_OBJECT_SQL} AND json_type(body_text, '$.device') = 'VARCHAR'),
samples AS (SELECT body_text, unnest(CAST(json_extract(body_text, '$.batch') AS JSON[])) AS e FROM m WHERE json_type(body_text, '$.batch') = 'ARRAY'),
r AS (SELECT json_extract_string(body_text, '$.device') AS device, epoch_ms(receiveTimestamp) AS t,
             CAST(json_extract_string(body_text, '$.cpu') AS DOUBLE) AS cpu FROM m WHERE json_type(body_text, '$.cpu') IN {_NUMBER}
      UNION ALL
      SELECT json_extract_string(body_text, '$.device'), CAST(json_extract_string(e, '$.t') AS BIGINT), CAST(json_extract_string(e, '$.cpu') AS DOUBLE)
      FROM samples WHERE {_integer_sql('e', 't')} AND json_type(e, '$.cpu') IN {_NUMBER})
SELECT device, make_timestamp((t - ((t % {HOUR_MS}) + {HOUR_MS}) % {HOUR_MS}) * 1000) AS hour, count(*) AS readings,
       avg(cpu) AS mean_cpu, max(cpu) AS max_cpu FROM r GROUP BY 1, 2
"""
