"""Queries over the staged documents in the ``stage_files`` table and their associated claims."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import timestamp_ntz_literal
from tarnhouse.operators.compare import union_with_label
from tarnhouse.plans.documents import claims, letters
from tarnhouse.plans.documents.categories import (
    claim_letters,
    train_category_model,
    predict_categories,
)
from tarnhouse.plans.documents.intake import (
    PUBLISHED_DOCUMENTS,
    DocumentIntake,
    diff_text_snapshots,
)
from tarnhouse.plans.documents.notices import (
    DirectoryTable,
    current_files,
    directory_listing,
)
from tarnhouse.plans.documents.texts import (
    PDF_TEXT_TABLE,
    extract_pdf_texts,
    store_pdf_texts,
)
from tarnhouse.plans.feed.travellers import PROFILES, get_latest_profiles
from tarnhouse.sources.dataset import attach, load
from tarnhouse.sources.folder_files import ScratchFiles, write_files
from tarnhouse.storage.lakehouse import Lakehouse
from tarnhouse.storage.scratch import WorkingFolder, materialize
from tarnhouse.streaming.documents import (
    FirstUploadsTable,
    run_document_intake,
    sync_folder,
)
from tarnhouse.streaming.runner import replay

EARLIER_STAGE = date(2020, 1, 1)


def _load_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stage_files")


def _load_pdf_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pdf_texts(_load_notifications(spark, data_dir))


def document_intake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications through ingest, transform and publish, with restarts, and return the published view."""
    lakehouse = Lakehouse.scratch(spark)
    claims_table = attach(lakehouse, data_dir, "claims")
    replay(
        _load_notifications(spark, data_dir),
        "change_id",
        lambda notifications: run_document_intake(
            lakehouse, notifications, claims_table
        ),
    )
    return lakehouse.table(PUBLISHED_DOCUMENTS)


def document_folder_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a filesystem folder at an earlier and the current snapshot, returning file text and claim status per run."""
    lakehouse = Lakehouse.scratch(spark)
    notifications = _load_notifications(spark, data_dir)
    claims_table = attach(lakehouse, data_dir, "claims")
    is_before_cutoff = F.col("changed_at") < EARLIER_STAGE
    status_expr = "CASE WHEN NOT is_pdf THEN 'other' WHEN readable THEN 'readable' ELSE 'unreadable' END AS status"

    def run_sync(folder_uri: str) -> DataFrame:
        published = sync_folder(lakehouse, folder_uri, claims_table)
        files = DirectoryTable(lakehouse).read().join(published, "file_path", "left")
        return materialize(
            files.selectExpr(
                "file_path", "size_bytes", status_expr, "doc_text", "claim_status"
            )
        )

    with ScratchFiles(spark, "documents") as folder:
        write_files(current_files(notifications.filter(is_before_cutoff)), folder.uri)
        results_by_run = {1: run_sync(folder.uri)}
        latest_files = current_files(notifications)
        folder.keep_only(latest_files)
        # Files last modified before the cutoff are already in the folder.
        write_files(latest_files.filter(~is_before_cutoff.eqNullSafe(True)), folder.uri)
        results_by_run[2] = run_sync(folder.uri)
    return union_with_label("run_no", results_by_run).withColumn(
        "run_no", F.col("run_no").cast("bigint")
    )


def document_text_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load document text from an earlier stage snapshot, merge all later changes, and return a per-file diff."""
    notifications = _load_notifications(spark, data_dir)
    intake = DocumentIntake(Lakehouse.scratch(spark))
    intake.merge(notifications.filter(F.col("changed_at") < EARLIER_STAGE), run_no=1)
    intake.merge(notifications.filter(F.col("changed_at") >= EARLIER_STAGE), run_no=2)
    return diff_text_snapshots(intake.texts.changes(1), intake.texts.read())


def document_task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document tasks on each year's notifications and return each task's input and output row counts."""
    notifications = _load_notifications(spark, data_dir)
    intake = DocumentIntake(Lakehouse.scratch(spark))
    for (year,) in sorted(
        notifications.select(F.year("changed_at")).distinct().collect()
    ):
        start, end = (
            timestamp_ntz_literal(bound.replace(year=year))
            for bound in (datetime.min, datetime.max)
        )
        intake.run(
            notifications.filter(F.col("changed_at").between(start, end)), run_no=year
        )
    return intake.log.read().selectExpr(
        "run_no AS run_year", "task_no", "task_name", "rows_in", "rows_out"
    )


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications, with restarts, into a table that records each path's first upload exactly once."""
    job = FirstUploadsTable(Lakehouse.scratch(spark))
    replay(_load_notifications(spark, data_dir), "change_id", job.catch_up)
    return job.table.read().drop("batch_no")


def directory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the name, size and modification time of every currently staged file."""
    directory = DirectoryTable(Lakehouse.scratch(spark))
    directory.refresh(directory_listing(_load_notifications(spark, data_dir)))
    return directory.read()


def stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, modified or removed since an earlier stored listing."""
    notifications = _load_notifications(spark, data_dir)
    directory = DirectoryTable(Lakehouse.scratch(spark))
    directory.refresh(directory_listing(notifications, before=EARLIER_STAGE))
    return directory.refresh(directory_listing(notifications))


def pdf_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save the text of every staged PDF, with an error message for each unreadable file."""
    texts = store_pdf_texts(
        Lakehouse.scratch(spark), _load_notifications(spark, data_dir)
    )
    return texts.select("file_path", "readable", "n_pages", "doc_text", "error_message")


def pdf_letter_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the claim, passenger, flight, date and total from each letter."""
    return letters.build_letter_fields(
        Lakehouse.scratch(spark), _load_pdf_texts(spark, data_dir)
    )


def pdf_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract expense line items from the letters, with their page, quantity and price."""
    return letters.build_expense_lines(
        Lakehouse.scratch(spark), _load_pdf_texts(spark, data_dir)
    )


def letter_expense_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each letter's expense line items sum to its stated total."""
    lakehouse = Lakehouse.scratch(spark)
    texts = store_pdf_texts(lakehouse, _load_notifications(spark, data_dir))
    fields = letters.build_letter_fields(lakehouse, texts)
    expenses = letters.build_expense_lines(lakehouse, texts)
    return letters.check_expense_totals(fields, expenses)


def document_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view that joins each document's stored text to its claim, carrier and traveller."""
    lakehouse = Lakehouse.scratch(spark)
    store_pdf_texts(lakehouse, _load_notifications(spark, data_dir))
    lakehouse.save(PROFILES, get_latest_profiles(load(spark, data_dir, "travellers")))
    claims_table = attach(lakehouse, data_dir, "claims")
    carriers_table = attach(lakehouse, data_dir, "carriers")
    return claims.publish_enriched_documents(
        lakehouse, PDF_TEXT_TABLE, claims_table, carriers_table, PROFILES
    )


def claim_document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim has a readable letter and whether the letter's total matches the recorded amount."""
    return claims.check_claim_documents(
        load(spark, data_dir, "claims"), _load_pdf_texts(spark, data_dir)
    )


def document_keyword_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("hotel", "voucher")
) -> DataFrame:
    """Return documents containing all the keywords, with their first matching line and claim status."""
    return claims.search_claim_documents(
        _load_pdf_texts(spark, data_dir), load(spark, data_dir, "claims"), words
    )


def claims_by_flight_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize passenger claims and their document coverage by carrier and flight outcome."""
    flights = load(spark, data_dir, "flights")
    return claims.claims_by_outcome(
        load(spark, data_dir, "claims"), flights, _load_pdf_texts(spark, data_dir)
    )


def claim_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims linked as follow-ups into cases, and return each claim's case, case size and case amount."""
    return claims.group_claims_into_cases(load(spark, data_dir, "claims"))


def claim_category_model(
    spark: SparkSession, data_dir: str, trained: date = date(2020, 7, 1)
) -> DataFrame:
    """Train on the letters of labelled claims filed before ``trained`` and predict a category for all other claims."""
    is_training_row = (F.col("filed_at") < trained) & F.isnotnull("category")
    with WorkingFolder(spark, "letters") as folder:
        all_letters = materialize(
            claim_letters(
                load(spark, data_dir, "claims"), _load_pdf_texts(spark, data_dir)
            ),
            folder.uri,
        )
        weights = train_category_model(
            Lakehouse.scratch(spark), all_letters.filter(is_training_row)
        )
        return materialize(
            predict_categories(weights, all_letters.filter(~is_training_row))
        )
