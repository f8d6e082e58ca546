"""Reports that combine passenger claims with their documents, flights and follow-ups.

Documents are pre-aggregated per claim, and claims per flight, before joining. This avoids join skew from a claim with
thousands of files or a flight with thousands of claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.casts import money
from tarnhouse.functions.columns import total_amount
from tarnhouse.functions.text import extract_label_value
from tarnhouse.operators.graph import find_components_by_parent
from tarnhouse.operators.newest import get_latest_per_key
from tarnhouse.plans.documents.letters import search_words
from tarnhouse.plans.flights.reports import (
    FLIGHT_KEY_COLUMNS,
    LATE_THRESHOLD_MINUTES,
    REPORT_ORDER_COLUMNS,
    select_with_flight_key,
)
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import broadcast_if_small, materialize

ENRICHED = "modeled.enriched_documents"


def publish_enriched_documents(
    lakehouse: Lakehouse, texts: str, claims: str, carriers: str, profiles: str
) -> DataFrame:
    """Create a view that enriches each readable document with its claim, carrier and traveller.

    ``texts``, ``claims``, ``carriers`` and ``profiles`` are table names; the last three must have unique keys. Claims
    are enriched first, so the document text passes through only one join. No join follows an aggregation, which lets
    adaptive query execution (AQE) broadcast small tables and split skewed partitions in the other joins.
    """
    lakehouse.create_view(
        ENRICHED,
        f"""
        WITH completed AS (
            SELECT claim_ref, filed_at, amount, carrier_name, full_name
            FROM {lakehouse.sql_name(claims)} AS claim
            LEFT JOIN {lakehouse.sql_name(carriers)} AS carrier ON carrier.op_carrier = upper(trim(claim.op_carrier))
            LEFT JOIN {lakehouse.sql_name(profiles)} AS profile ON profile.traveller_no = claim.traveller_no
        )
        SELECT file_path, doc_text, document.claim_ref, completed.claim_ref IS NOT NULL AS claim_found,
               filed_at, amount, carrier_name, full_name
        FROM {lakehouse.sql_name(texts)} AS document
        LEFT JOIN completed ON completed.claim_ref = document.claim_ref
        WHERE readable
        """,
    )
    return lakehouse.table(ENRICHED)


def search_claim_documents(
    texts: DataFrame, claims: DataFrame, words: Sequence[str]
) -> DataFrame:
    """Return the documents containing all ``words``, each with its first matching line and claim status."""
    matches = search_words(texts, words).join(
        claims.select("claim_ref", "claim_status"), "claim_ref", "left"
    )
    return matches.select(
        "file_path", "n_hits", "first_line_no", "first_line", "claim_status"
    )


def check_claim_documents(claims: DataFrame, texts: DataFrame) -> DataFrame:
    """Reconcile each claim's amount with the total in its latest readable letter, reporting a ``verdict``."""
    letters = texts.filter("claim_ref IS NOT NULL").select(
        "claim_ref",
        "readable",
        "changed_at",
        F.when(F.col("readable"), F.col("file_path")).alias("file_path"),
        extract_label_value("doc_text", "Total").alias("letter_total"),
    )
    latest = get_latest_per_key(
        letters,
        ["claim_ref"],
        ["readable", "changed_at", "file_path"],
        n_documents=F.count("*"),
    )
    verdict = (
        F.when(F.col("n_documents") == 0, "no_document")
        .when(F.isnull("file_path"), "unreadable")
        .when(F.isnull("letter_total"), "no_total")
        .when(F.isnull("amount"), "no_amount")
        .when(F.col("letter_total") != F.col("amount"), "differs")
        .otherwise("agrees")
    )
    return (
        claims.join(latest, "claim_ref", "left")
        .fillna({"n_documents": 0})
        .withColumn("letter_total", money("letter_total"))
        .select(
            "claim_ref",
            "n_documents",
            "file_path",
            "letter_total",
            "amount",
            verdict.alias("verdict"),
        )
    )


def claims_by_outcome(
    claims: DataFrame, flights: DataFrame, texts: DataFrame
) -> DataFrame:
    """Aggregate claims, amounts and letters by carrier and flight outcome, using each flight's latest report."""
    claims = select_with_flight_key(claims, "claim_ref", "amount")
    page_counts = (
        texts.filter("readable")
        .groupBy("claim_ref")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    flight_totals = (
        claims.join(page_counts, "claim_ref", "left")
        .groupBy(*FLIGHT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_claims"),
            F.sum("amount").alias("amount"),
            F.count("n_pages").alias("n_documented"),
            F.sum("n_pages").alias("n_pages"),
        )
    )
    outcome = (
        F.when(F.isnull("loaded_at"), "no_flight")
        .when(F.col("cancelled") == 1, "cancelled")
        .when(F.isnull("arr_delay"), "unknown")
        .when(F.col("arr_delay") >= LATE_THRESHOLD_MINUTES, "late")
        .otherwise("on_time")
    )
    return (
        flight_totals.join(
            _get_latest_flight_reports(claims, flights),
            list(FLIGHT_KEY_COLUMNS),
            "left",
        )
        .groupBy("op_carrier", outcome.alias("flight_outcome"))
        .agg(
            F.sum("n_claims").alias("n_claims"),
            total_amount("amount").alias("total_amount"),
            F.sum("n_documented").alias("n_documented"),
            F.zeroifnull(F.sum("n_pages")).alias("n_pages"),
        )
    )


def _get_latest_flight_reports(claims: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the latest report for each flight that has a claim.

    Few flights have one, so reports are prefiltered with a semi join on the key hash before sorting.
    """
    key_hash = F.xxhash64(*FLIGHT_KEY_COLUMNS)
    claimed_hashes = broadcast_if_small(
        claims.select(key_hash.alias("claimed")).distinct()
    )
    reports = select_with_flight_key(flights, *REPORT_ORDER_COLUMNS).join(
        claimed_hashes, key_hash == F.col("claimed"), "left_semi"
    )
    return get_latest_per_key(reports, FLIGHT_KEY_COLUMNS, REPORT_ORDER_COLUMNS)


def group_claims_into_cases(claims: DataFrame) -> DataFrame:
    """Group claims into cases: connected components of follow-up links, each identified by its earliest claim."""
    components = find_components_by_parent(claims, "claim_ref", "parent_ref")
    # Materialize so that neither side of the join below is an aggregation and AQE can split a skewed case's partition.
    cases = materialize(
        components.join(claims, "claim_ref")
        .groupBy("anchor")
        .agg(
            F.min(F.struct("filed_at", "claim_ref"))["claim_ref"].alias("case_ref"),
            F.count("*").alias("case_size"),
            total_amount("amount").alias("case_amount"),
        )
    )
    return components.join(cases, "anchor", "left").drop("anchor")
