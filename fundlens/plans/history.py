"""The history of received filings, and what it shows: months that funds skipped, late filings, claims
without a receipt and files that could not be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.keys import cnpj_masked, cnpj_num, mask_digits
from fundlens.functions.periods import first_of_month
from fundlens.functions.times import parse_time
from fundlens.operators.joins import attach
from fundlens.operators.receipts.text import text_receipts
from fundlens.operators.receipts.whole import month_of, whole_receipts
from fundlens.operators.reconcile import keyed_registry
from fundlens.plans.reconciliation import DEFAULT_ADMIN, reconciled
from fundlens.session import checkpointed, folder_tag, output_path, stored
from fundlens.sources import tables as T


def received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt, workbooks and documents alike: ``doc_id``, ``at`` (its place there), ``CNPJ``,
    ``origin``, ``month``, ``time``, ``protocol``, ``status``, and whether it is ``complete``: has a readable
    tax id, kind and month."""
    sheets = whole_receipts(T.read_table(spark, data_dir, T.RECEIPT_CELLS)).select(
        "doc_id", F.col("receipt").alias("at"), mask_digits(F.col("key")).alias("CNPJ"), "period",
        parse_time(F.col("time")).alias("time"), "protocol", "status")
    texts = text_receipts(T.read_table(spark, data_dir, T.RECEIPT_PAGES)).select(
        "doc_id", F.col("offset").alias("at"), "CNPJ", F.col("Balancete_Competencia").alias("period"),
        F.lit(None).cast("timestamp_ntz").alias("time"), F.col("Balancete_Protocolo").alias("protocol"),
        F.col("Balancete_Status").alias("status"))
    origins = T.read_table(spark, data_dir, T.RECEIPT_FILES).select("doc_id", "origin")
    complete = F.col("CNPJ").isNotNull() & F.col("origin").isNotNull() & F.col("month").isNotNull()
    # Exploded, a month is read once per receipt; as a plain column it would be read again by every filter on it.
    return (sheets.unionByName(texts).join(origins, "doc_id", "left")
            .select("*", F.explode(F.array(month_of(F.col("period")))).alias("month")).withColumn("complete", complete))


def by_month(receipts: DataFrame) -> DataFrame:
    """One row per fund, filing kind and month with a complete receipt: how many receipts, the first
    time, and protocol and status of the latest one."""
    latest = F.max(F.struct(F.col("time").isNotNull(), "time", -F.col("doc_id"), -F.col("at"),
                            F.coalesce("protocol", F.lit("")).alias("protocol"), F.coalesce("status", F.lit("")).alias("status")))
    return (receipts.filter("complete").groupBy("CNPJ", "origin", "month")
            .agg(F.count("*").alias("receipts"), F.min("time").alias("first_time"), latest.alias("_latest"))
            .select("CNPJ", "origin", "month", "receipts", "first_time", "_latest.protocol", "_latest.status"))


def filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filings received, ``by_month``. Receipts that aren't complete go to the quarantine table
    ``receipt_quarantine``."""
    receipts = checkpointed(received(spark, data_dir))
    receipts.filter("not complete").drop("complete").write.mode("overwrite").parquet(
        output_path(spark, "receipt_quarantine", folder_tag(data_dir)))
    return by_month(receipts)


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months without a receipt between a fund's first and last filing of a kind."""
    number = F.substring("month", 4, 4).cast("int") * 12 + F.substring("month", 1, 2).cast("int") - 1
    by_fund = Window.partitionBy("CNPJ", "origin").orderBy("n")
    written = lambda n: F.format_string("%02d/%04d", F.pmod(n, F.lit(12)) + 1, F.floor(n / 12))
    return (by_month(received(spark, data_dir)).select("CNPJ", "origin", number.alias("n"))
            .withColumn("next", F.lead("n").over(by_fund)).filter("next > n + 1")
            .select("CNPJ", "origin", written(F.col("n") + 1).alias("from_month"), written(F.col("next") - 1).alias("to_month"),
                    (F.col("next") - F.col("n") - 1).cast("bigint").alias("months")))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the end of the month each administrator's funds first filed, by filing kind
    and month; filings without a time are left out. Funds that the registry lacks have no administrator."""
    month_end = F.last_day(F.to_date("month", "MM/yyyy"))
    # Kept, as ``attach`` looks at its rows twice.
    filings = checkpointed(by_month(received(spark, data_dir)).filter("first_time is not null").select(
        cnpj_num(F.col("CNPJ")).alias("cnpj_num"), "origin", "month", F.datediff(F.to_date("first_time"), month_end).alias("days")))
    registry = keyed_registry(T.read_table(spark, data_dir, T.REGISTRY), ["Administrador"])
    return (attach(filings, registry, ["cnpj_num"])
            .groupBy(F.col("Administrador").alias("administrator"), "origin", "month")
            .agg(F.count("*").alias("filings"), F.avg("days").alias("mean_days"), F.max("days").cast("bigint").alias("max_days")))


def unproven_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings that the working sheet claims but no receipt proves: there is none for the fund, kind
    and month, or it has another protocol number."""
    digits = lambda text: F.regexp_replace(F.coalesce(text, F.lit("")), r"\D", "")
    claims = F.array(*[F.struct(F.lit(origin).alias("origin"), first_of_month(F.col(f"{name}_Competencia")).alias("claimed"),
                                F.col(f"{name}_Protocolo").alias("sheet_protocol"))
                       for name, origin in (("CDA", "CDA"), ("Balancete", "BALANCETE"))])
    claimed = (T.read_table(spark, data_dir, T.FILING_SHEET)
               .select("sheet_row", cnpj_masked(F.col("CNPJ")).alias("CNPJ"), F.inline(claims))
               .filter(F.col("CNPJ").isNotNull() & F.col("claimed").rlike(r"^01/\d\d/\d{4}$"))
               .withColumn("month", F.substring("claimed", 4, 7)).drop("claimed"))
    proof = by_month(received(spark, data_dir)).select("CNPJ", "origin", "month", F.col("protocol").alias("receipt_protocol"))
    missing = F.col("receipt_protocol").isNull()
    return (attach(claimed, proof, ["CNPJ", "origin", "month"])
            .filter(missing | (digits(F.col("sheet_protocol")) != digits(F.col("receipt_protocol"))))
            .select("sheet_row", "origin", "CNPJ", "month", "sheet_protocol", "receipt_protocol",
                    F.when(missing, "no_receipt").otherwise("other_protocol").alias("result")))


def missing_filings(spark: SparkSession, data_dir: str, admin: str = DEFAULT_ADMIN) -> DataFrame:
    """For every month with any receipt, the funds in both registry and ledger that lack a CDA or
    Balancete receipt for it."""
    filings = stored(by_month(received(spark, data_dir)).filter(F.col("origin").isin("CDA", "BALANCETE"))
                     .select("CNPJ", "origin", "month"))
    months = [r["month"] for r in filings.select("month").distinct().collect()]  # as many as the calendar has
    held = filings.groupBy("CNPJ").agg(*[F.collect_set(F.when(F.col("origin") == o, F.col("month"))).alias(o) for o in ("CDA", "BALANCETE")])
    funds = reconciled(spark, data_dir, admin).filter("report = 'both'").select("CNPJ", "name", "Drive")
    lacks = lambda origin: ~F.coalesce(F.array_contains(origin, F.col("month")), F.lit(False))
    return (attach(funds, held, ["CNPJ"])
            .withColumn("month", F.explode(F.array(*map(F.lit, months)).cast("array<string>")))
            .withColumn("missing", F.when(lacks("CDA") & lacks("BALANCETE"), "both").when(lacks("CDA"), "cda_only")
                        .when(lacks("BALANCETE"), "balancete_only"))
            .filter("missing is not null").select("month", "CNPJ", "name", "Drive", "missing"))


def receipt_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt file how many receipts were read and how many can be used, so that an unread file
    doesn't pass for a missing filing. Files known only by their cells or pages are listed too."""
    none, no_text = F.lit(0).cast("bigint"), F.lit(None).cast("string")
    files = T.read_table(spark, data_dir, T.RECEIPT_FILES).select("doc_id", "file_name", "origin", none.alias("found"), none.alias("usable"), F.lit(False).alias("content"))
    contents = [T.read_table(spark, data_dir, table).select("doc_id", no_text.alias("file_name"), no_text.alias("origin"), none.alias("found"), none.alias("usable"), F.lit(True).alias("content")).distinct()
                for table in (T.RECEIPT_CELLS, T.RECEIPT_PAGES)]
    receipts = received(spark, data_dir).select("doc_id", no_text.alias("file_name"), no_text.alias("origin"), (none + 1).alias("found"),
                                                F.col("complete").cast("bigint").alias("usable"), F.lit(True).alias("content"))
    per_file = (files.union(contents[0]).union(contents[1]).union(receipts).groupBy("doc_id")
                .agg(F.max("file_name").alias("file_name"), F.max("origin").alias("origin"), F.sum("found").alias("receipts"),
                     F.sum("usable").alias("usable"), F.bool_or("content").alias("_content")))
    result = (F.when(~F.col("_content"), "no_content").when(F.col("receipts") == 0, "nothing_read")
              .when(F.col("usable") < F.col("receipts"), "incomplete").otherwise("complete"))
    return per_file.select("doc_id", "file_name", "origin", "receipts", "usable", result.alias("result"))
