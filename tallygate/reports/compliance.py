"""Reports on scanner findings, compliance events and the document pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tallygate.functions.nulls import all_not_null, sum_or_zero
from tallygate.functions.times import micros_between, utc_date
from tallygate.model.events import RISKS
from tallygate.model.tables import RESPONSE_ORDER
from tallygate.operators.dedupe import deduplicate_by_key
from tallygate.operators.joins import lookup_join, union_by_name
from tallygate.operators.json_fields import explode_entries
from tallygate.operators.responses import REQUEST_KEY

# Event type prefixes for compliance events and document stages.
COMPLIANCE_PREFIX = "com.example.compliance."
DOCUMENT_PREFIX = "com.example.activity.document."

# Severity levels counted in `severe_events`.
HIGH_SEVERITIES = ("high", "critical")


def findings_by_category(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Sum scanner findings per origin, tenant and category, using only 32-bit JSON integers."""
    call_findings = calls.select(
        lit("tool_call").alias("origin"), "tenant_id", "findings"
    )
    findings = call_findings.union(
        responses.select(lit("response"), "tenant_id", "tags")
    )
    count = when(col("value_kind") == "number", col("value_text").try_cast("int"))
    entries = explode_entries(findings, "findings")
    counts = entries.withColumn("count", count).filter(all_not_null("count"))
    return counts.groupBy("origin", "tenant_id", col("key_name").alias("category")).agg(
        F.sum("count").alias("finding_count"), F.count("*").alias("row_count")
    )


def daily_risk(responses: DataFrame) -> DataFrame:
    """Aggregate assurance findings per tenant and day, by direction and risk type."""
    inbound = col("assurance_inbound_count")
    outbound = col("assurance_outbound_count")
    request_count = F.count("*")
    flagged_count = count_if((inbound > 0) | (outbound > 0))
    return responses.groupBy(
        "tenant_id", utc_date("event_time").alias("event_date")
    ).agg(
        request_count.alias("requests"),
        flagged_count.alias("flagged_requests"),
        (flagged_count / request_count).alias("flagged_share"),
        sum_or_zero(inbound).alias("inbound_findings"),
        sum_or_zero(outbound).alias("outbound_findings"),
        *(sum_or_zero(f"nist_{risk}").alias(risk) for risk in RISKS),
    )


def framework_summary(activity: DataFrame) -> DataFrame:
    """Count events, subjects and users per tenant, compliance framework and severity."""
    frameworks = explode(array_distinct("frameworks"))
    framework_events = activity.withColumn("framework", frameworks).filter(
        all_not_null("framework")
    )
    return framework_events.groupBy("tenant_id", "framework", "severity").agg(
        F.count("*").alias("event_count"),
        count_distinct("subject").alias("subject_count"),
        count_distinct("user_id").alias("user_count"),
        F.max("event_time").alias("last_time"),
    )


def events_by_model(
    activity: DataFrame, responses: DataFrame, type_prefix: str = COMPLIANCE_PREFIX
) -> DataFrame:
    """Attribute compliance events to the model and application of their request's first response.

    Events are pre-aggregated to one row per request, and only matching responses are deduplicated.
    """
    group_cols = ("tenant_id", "model", "source_app")
    is_severe = col("severity").isin(*HIGH_SEVERITIES)
    event_counts = (
        activity.filter(
            col("event_type").startswith(type_prefix) & all_not_null("request_id")
        )
        .groupBy("tenant_id", col("request_id").alias("request_event_id"))
        .agg(F.count("*").alias("events"), count_if(is_severe).alias("severe"))
    )
    matched = lookup_join(
        responses.filter(all_not_null("request_event_id")), event_counts, REQUEST_KEY
    )
    flagged = deduplicate_by_key(matched, REQUEST_KEY, RESPONSE_ORDER).select(
        *group_cols, "events", "severe"
    )
    return (
        union_by_name(responses.select(*group_cols), flagged)
        .groupBy(*group_cols)
        .agg(
            count_if(isnull("events")).alias("requests"),
            F.count("events").alias("flagged_requests"),
            sum_or_zero("events").alias("event_count"),
            sum_or_zero("severe").alias("severe_events"),
        )
    )


def document_funnel(
    activity: DataFrame, type_prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """Count uploaded, processed, indexed and failed documents per tenant and upload date.

    A stage's timestamp is that of its earliest event at or after the previous stage.
    """
    document_key = ("tenant_id", "subject")

    def get_stage_events(*stages: str) -> DataFrame:
        """Return the events for `stages`, with each timestamp in a column named after its stage."""
        stage_types = {stage: type_prefix + stage for stage in stages}
        event_type = col("event_type")
        event_time = col("event_time")
        stage_times = (
            when(event_type == name, event_time).alias(stage)
            for stage, name in stage_types.items()
        )
        is_stage_event = all_not_null("subject") & event_type.isin(
            *stage_types.values()
        )
        return activity.filter(is_stage_event).select(*document_key, *stage_times)

    def advance_to_stage(
        stage: str, documents: DataFrame, previous_stage: str
    ) -> DataFrame:
        events = lookup_join(get_stage_events(stage), documents, document_key)
        valid_events = events.filter(col(stage) >= col(previous_stage))
        # Grouping by `failed` keeps it from being pruned, so the uploads are scanned only once.
        return valid_events.groupBy(*document_key, "uploaded", "failed").agg(
            F.min(stage).alias(stage)
        )

    uploaded = (
        get_stage_events("uploaded", "failed")
        .groupBy(*document_key)
        .agg(F.min("uploaded").alias("uploaded"), F.max("failed").alias("failed"))
        .filter(all_not_null("uploaded"))
    )
    processed = advance_to_stage("processed", uploaded, previous_stage="uploaded")
    indexed = advance_to_stage("indexed", processed, previous_stage="processed")
    funnel_stages = union_by_name(
        uploaded.withColumn("is_upload", lit(True)), processed, indexed
    )
    return funnel_stages.groupBy(
        "tenant_id", utc_date("uploaded").alias("upload_date")
    ).agg(
        count_if("is_upload").alias("uploaded"),
        F.count("processed").alias("processed"),
        F.count("indexed").alias("indexed"),
        count_if(col("is_upload") & (col("failed") >= col("uploaded"))).alias("failed"),
        (avg(micros_between("uploaded", "indexed")) / 1e6).alias(
            "mean_seconds_to_index"
        ),
    )
