"""Live views of the gateway topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
)

from tallygate.functions.measures import BILLING_COLUMNS, billed_cost, is_http_error
from tallygate.functions.nulls import all_not_null
from tallygate.functions.text import empty_to_null
from tallygate.functions.times import (
    HOUR,
    floor_timestamp,
    shift_timestamp,
    window_start,
)
from tallygate.jobs.refresh import groups_of, refresh_groups
from tallygate.model.events import PROXY, REQUEST, RESPONSE, TOOL_CATALOGUE
from tallygate.model.tables import ARRIVAL_ORDER, FLOW_KEY, RESPONSES, TableSchema
from tallygate.operators.dedupe import deduplicate_by_key
from tallygate.operators.envelopes import read_events
from tallygate.operators.joins import lookup_join, union_by_name, semi_join
from tallygate.operators.offers import OFFER_ORDER, offered_tools
from tallygate.operators.responses import REQUEST_KEY, get_valid_responses
from tallygate.operators.time_spans import TimeSpans
from tallygate.streaming.views import KeyedView, DeduplicatingView, LiveView
from tallygate.workspace import cached


class ModelErrorRates(DeduplicatingView):
    """Error rate and mean latency per model, over a one-hour window sliding every 15 minutes.

    Responses are pre-aggregated into 15-minute buckets, so a late response only requires
    rescanning its own bucket.
    """

    window, slide = HOUR, timedelta(minutes=15)

    ledger_layout = RESPONSES.narrowed_to(
        "vendor", "model", "http_status", "end_to_end_ms"
    )
    quarters_layout = TableSchema.of(
        ("quarter_start", "vendor", "model"),
        quarter_start="timestamp",
        vendor="string",
        model="string",
        **dict.fromkeys(
            ("requests", "errors", "timed_requests", "latency_ms"), "bigint"
        ),
    )
    result_layout = TableSchema.of(
        ("window_start", "vendor", "model"),
        window_start="timestamp",
        vendor="string",
        model="string",
        requests="bigint",
        errors="bigint",
        error_rate="double",
        mean_latency_ms="double",
    )

    @classmethod
    def layouts(cls) -> dict[str, TableSchema]:
        return super().layouts() | {"_quarters": cls.quarters_layout}

    def extract(self, messages: DataFrame) -> DataFrame:
        return get_valid_responses(messages, self.ledger_layout.values, self.dialect)

    def update(self, batch_df: DataFrame) -> None:
        bucket_table = self.table("_quarters")
        self.ledger.append_new(batch_df)
        refresh_groups(
            bucket_table, self.ledger, self._sum_quarters, batch_df, self.slide
        )

        time_col, *model_key = self.result_layout.key
        with groups_of(
            self._in_windows(batch_df, "event_time"), time_col, model_key, self.slide
        ) as affected:
            buckets = bucket_table.read(affected.spans.widened(after=self.window))
            windowed_buckets = affected.among(
                self._in_windows(buckets, "quarter_start"), time_col
            )
            rates = windowed_buckets.groupBy(time_col, *model_key).agg(
                F.sum("requests").alias("requests"),
                F.sum("errors").alias("errors"),
                (F.sum("errors") / F.sum("requests")).alias("error_rate"),
                try_divide(F.sum("latency_ms"), F.sum("timed_requests")).alias(
                    "mean_latency_ms"
                ),
            )
            self.result.update_rows(affected.read(self.result), rates)

    def _sum_quarters(self, responses: DataFrame) -> DataFrame:
        bucket_start = floor_timestamp("event_time", self.slide).alias("quarter_start")
        return responses.groupBy(bucket_start, "vendor", "model").agg(
            count("*").alias("requests"),
            count_if(is_http_error()).alias("errors"),
            count("end_to_end_ms").alias("timed_requests"),
            F.sum("end_to_end_ms").alias("latency_ms"),
        )

    def _in_windows(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(
            "window_start", window_start(time_col, self.window, self.slide)
        )


class FlowTotals(KeyedView):
    """Running token and cost totals for each flow, with the status of its latest response."""

    key = FLOW_KEY
    ledger_layout = RESPONSES.narrowed_to()
    result_layout = TableSchema.of(
        ("whereabouts", *FLOW_KEY),
        tenant_id="string",
        flow_id="string",
        requests="bigint",
        total_tokens="bigint",
        billed_usd="double",
        first_time="timestamp",
        last_time="timestamp",
        last_status="string",
        last_response_id="string",
        whereabouts="timestamp",
        updated_at="timestamp",
    )
    bookkeeping = ("last_response_id", "whereabouts", "updated_at")

    def events(self, messages: DataFrame) -> DataFrame:
        columns = ("flow_id", "status", "total_tokens", *BILLING_COLUMNS)
        responses = get_valid_responses(messages, columns, self.dialect)
        return responses.withColumn("flow_id", empty_to_null("flow_id"))

    def revise(
        self, existing_df: DataFrame, events: DataFrame, keys: DataFrame
    ) -> None:
        def merge_events(totals: DataFrame, new_events: DataFrame) -> DataFrame:
            increments = new_events.select(
                *FLOW_KEY,
                "total_tokens",
                lit(1).alias("requests"),
                billed_cost().alias("billed_usd"),
                *(
                    col("event_time").alias(name)
                    for name in ("first_time", "last_time")
                ),
                col("status").alias("last_status"),
                col("response_event_id").alias("last_response_id"),
                col("updated_at").alias("now"),
            )
            latest_cols = ("last_time", "last_response_id", "last_status")
            flows = union_by_name(totals, increments, keys).groupBy(*FLOW_KEY)
            return flows.agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("requests", "total_tokens", "billed_usd")
                ),
                *(F.min(name).alias(name) for name in ("first_time", "whereabouts")),
                *(
                    F.max(struct(*latest_cols))[name].alias(name)
                    for name in latest_cols
                ),
                coalesce(F.max("now"), F.max("updated_at")).alias("updated_at"),
            ).filter(all_not_null("requests"))

        self.accumulate(existing_df, events, merge_events)


class RequestResponseJoin(KeyedView):
    """Joins each request to its earliest response within the deadline, in any arrival order.

    Responses are stored in the ledger, and requests in the result table.
    """

    deadline = timedelta(minutes=10)

    key = REQUEST_KEY
    ledger_layout = TableSchema.of(
        (*RESPONSES.key, "request_event_id"),
        **RESPONSES.narrowed_to("request_event_id").types,
    )
    result_layout = TableSchema.of(
        ("whereabouts", *REQUEST_KEY),
        tenant_id="string",
        request_event_id="string",
        request_time="timestamp",
        model="string",
        answered="boolean",
        response_event_id="string",
        response_time="timestamp",
        whereabouts="timestamp",
    )
    bookkeeping = ("whereabouts",)

    def events(self, messages: DataFrame) -> DataFrame:
        request_type, response_type = (
            family.event_type(self.dialect) for family in (REQUEST, RESPONSE)
        )
        columns = (*self.ledger_layout.columns, "model")
        fields = RESPONSE.pick(columns)
        is_request = col("event_type") == request_type
        return (
            read_events(
                messages, fields, [request_type, response_type], dialect=self.dialect
            )
            .filter(all_not_null(*REQUEST_KEY))
            .filter(is_request | all_not_null("response_event_id"))
            .select(*columns, *ARRIVAL_ORDER, is_request.alias("is_request"))
        )

    def revise(
        self, existing_df: DataFrame, events: DataFrame, keys: DataFrame
    ) -> None:
        self.ledger.append_new(events.filter(~col("is_request")))
        incoming_df = events.filter("is_request").withColumnRenamed(
            "event_time", "request_time"
        )
        with cached(
            self._first_requests(existing_df, incoming_df).join(keys, [*REQUEST_KEY])
        ) as requests:
            response_spans = TimeSpans.of(requests, "request_time").widened(
                after=self.deadline
            )
            self.result.update_rows(
                existing_df, self._pair(requests, self.ledger.read(response_spans))
            )

    @staticmethod
    def _first_requests(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Deduplicate requests. Stored rows have null arrival columns, so sort before redeliveries."""
        deduplicated_df = deduplicate_by_key(
            union_by_name(existing_df, incoming_df), REQUEST_KEY
        )
        return deduplicated_df.select(*REQUEST_KEY, "request_time", "model")

    def _pair(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        request_time = col("request_time")
        within_deadline = col("event_time").between(
            request_time, shift_timestamp(request_time, self.deadline)
        )
        candidates = lookup_join(responses, requests, REQUEST_KEY).filter(
            within_deadline
        )
        order = (asc_nulls_last("event_time"), "response_event_id")
        return deduplicate_by_key(
            union_by_name(requests, candidates), REQUEST_KEY, order
        ).withColumns(
            {"answered": all_not_null("event_time"), "response_time": col("event_time")}
        )


class CurrentCatalogue(LiveView):
    """Tools in each proxy server's latest hourly snapshot. The result table is the only state."""

    result_layout = TableSchema.of(
        ("snapshot_at", "server_id", "tool_name"),
        server_id="string",
        tool_name="string",
        snapshot_at="timestamp",
        schema_bytes="int",
    )

    def extract(self, messages: DataFrame) -> DataFrame:
        offers = offered_tools(messages, [TOOL_CATALOGUE], self.dialect)
        proxy_offers = offers.filter(col("observed_by") == PROXY)
        return proxy_offers.select(*self.result_layout.columns, *OFFER_ORDER)

    def update(self, batch_df: DataFrame) -> None:
        existing_df = semi_join(self.result.read(), batch_df, ["server_id"])
        offers = union_by_name(existing_df, batch_df)
        latest_snapshots = offers.groupBy("server_id").agg(
            F.max("snapshot_at").alias("snapshot_at")
        )
        latest_offers = lookup_join(
            offers, latest_snapshots, latest_snapshots.columns, "left_semi"
        )
        # Stored offers have null arrival columns, so they sort before new ones from the same hour.
        deduplicated_df = deduplicate_by_key(
            latest_offers, self.result_layout.key, OFFER_ORDER
        )
        self.result.update_rows(existing_df, deduplicated_df)
