"""Monitoring tables for incoming uploads. Each batch writes its own partial results, so the queries are stateless."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.numeric import sum_or_zero
from panelcast.functions.periods import month_end, utc_date, utc_month
from panelcast.operators import feeds
from panelcast.operators.joins import union_all
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.batches import BatchTable
from panelcast.sources.growing import GrowingTable, Ledger
from panelcast.streaming.uploads import each_batch, start_query
from panelcast.workspace import run_concurrently


class UploadStatus:
    """Route city feed CSV lines to ``parsed`` and ``quarantine``, and track per-file metrics."""

    COUNTS = [f"{status}_lines" for status in feeds.LINE_STATUSES]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        metadata_ddl = "line_id bigint, file_name string, received_at timestamp"
        values_ddl = "layout string, ym string, hospital string, pfc string, units double, sales double"
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.parsed = BatchTable(
            spark, f"{folder}/parsed", f"{metadata_ddl}, {values_ddl}"
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{metadata_ddl}, raw_line string, status string",
        )
        self._tallies = BatchTable(
            spark,
            f"{folder}/tallies",
            f"file_name string, first_received timestamp, {counts_ddl}, ok_sales double",
        )

    def start(
        self, city_lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        writer = each_batch(feeds.parse_city_lines(city_lines), self._route)
        return [start_query(writer, f"{self.folder}/progress", interval)]

    def read(self) -> DataFrame:
        """Return one row per file. Per-batch aggregates are merged on read, so no streaming state is needed."""
        sums = [F.sum(name).alias(name) for name in [*self.COUNTS, "ok_sales"]]
        return (
            self._tallies.read()
            .groupBy("file_name")
            .agg(F.min("first_received").alias("first_received"), *sums)
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        file_metrics = batch_df.groupBy("file_name").agg(
            F.min("received_at").alias("first_received"),
            *[
                count_if(col("status") == status).alias(f"{status}_lines")
                for status in feeds.LINE_STATUSES
            ],
            sum_or_zero("sales").alias("ok_sales"),
        )
        routes = {
            self.parsed: batch_df.filter("status = 'ok'"),
            self.quarantine: feeds.get_rejected_lines(batch_df),
            self._tallies: file_metrics,
        }
        run_concurrently(
            self.spark,
            *[partial(table.write, df, batch_id) for table, df in routes.items()],
        )


class ArrivalWindows:
    """Track province feed row counts, distinct senders, amounts and late data per UTC arrival day and province.

    A row is late if it arrives more than ``grace_days`` after the end of its month. A ledger deduplicates each
    day's senders across batches, which makes the distinct sender count additive like the other metrics.
    """

    DAY = ["arrival_day", "province"]
    COUNTS = ["row_count", "senders", "late_rows"]
    AMOUNTS = ["amount", "late_amount"]

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 30) -> None:
        self.folder = folder
        self.grace_days = grace_days
        day_ddl = "arrival_day date, province string"
        month = year("arrival_day") * 100 + F.month("arrival_day")
        metric_fields = [
            *(f"{name} bigint" for name in self.COUNTS),
            *(f"{name} double" for name in self.AMOUNTS),
        ]
        self._senders = Ledger(
            spark,
            f"{folder}/senders",
            f"{day_ddl}, hospital_name string",
            month,
            ["hospital_name"],
        )
        self._days = GrowingTable(
            spark,
            f"{folder}/days",
            ", ".join([day_ddl, *metric_fields]),
            month,
            merge=self._per_day,
        )

    def start(
        self, province_feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        with_arrival_day = province_feed.withColumn(
            "arrival_day", utc_date("received_at")
        )
        stream_df = with_arrival_day.select(*self.DAY, "hospital_name", "ym", "amount")
        return [
            start_query(
                each_batch(stream_df, self._add), f"{self.folder}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        return self._days.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        new_senders = self._senders.admit(
            batch_df.dropna(subset="hospital_name"), batch_id
        ).withColumn("senders", lit(1))
        late_flag = when(
            datediff("arrival_day", month_end(col("ym"))) > self.grace_days, 1
        )
        metrics = batch_df.withColumns(
            {
                "row_count": lit(1),
                "late_rows": late_flag,
                "late_amount": late_flag * col("amount"),
            }
        )
        self._days.write(self._per_day(union_all([metrics, new_senders])), batch_id)

    def _per_day(self, df: DataFrame) -> DataFrame:
        counts = [coalesce(F.sum(name), lit(0)).alias(name) for name in self.COUNTS]
        return df.groupBy(*self.DAY).agg(
            *counts, *[sum_or_zero(name).alias(name) for name in self.AMOUNTS]
        )


class OutletStatus:
    """Track upload counts and missing target-period months for each province feed sender.

    A ledger deduplicates uploads across batches. Each sender's reported months are stored as a bitmask.
    """

    SENDER = ["province", "city", "hospital_name"]

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.folder = folder
        self.months = [int(month) for month in settings.target_months]
        sender_ddl = ", ".join(f"{name} string" for name in self.SENDER)
        upload_ddl = f"{sender_ddl}, received_at timestamp"
        month = utc_month("received_at")
        status_ddl = f"{sender_ddl}, uploads bigint, received_at timestamp, ym int, month_bits int"
        self._uploads = Ledger(
            spark, f"{folder}/uploads", upload_ddl, month, ["hospital_name"]
        )
        self._senders = GrowingTable(
            spark, f"{folder}/senders", status_ddl, merge=self._per_sender
        )

    def start(
        self, province_feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        stream_df = province_feed.dropna(subset="hospital_name").select(
            *self.SENDER, "received_at", "ym"
        )
        return [
            start_query(
                each_batch(stream_df, self._add), f"{self.folder}/progress", interval
            )
        ]

    def read(self) -> DataFrame:
        missing_months = [
            when(bit_get("month_bits", lit(i)) == 0, month)
            for i, month in enumerate(self.months)
        ]
        return self._senders.read().select(
            *self.SENDER,
            "uploads",
            col("received_at").alias("last_received"),
            col("ym").alias("last_ym"),
            bit_count("month_bits").alias("months_reported"),
            array_compact(array(*missing_months)).alias("missing_months"),
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        new_uploads = self._uploads.admit(batch_df, batch_id).withColumn(
            "uploads", lit(1)
        )
        month_bit = coalesce(
            *[when(col("ym") == month, 1 << i) for i, month in enumerate(self.months)],
            lit(0),
        )
        reported_months = batch_df.withColumns(
            {"uploads": lit(0), "month_bits": month_bit}
        )
        self._senders.write(
            self._per_sender(union_all([reported_months, new_uploads])), batch_id
        )

    def _per_sender(self, df: DataFrame) -> DataFrame:
        agg_funcs = {
            "uploads": F.sum,
            "received_at": F.max,
            "ym": F.max,
            "month_bits": bit_or,
        }
        return df.groupBy(*self.SENDER).agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )
