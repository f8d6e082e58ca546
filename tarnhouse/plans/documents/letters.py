"""Field parsing and keyword search over the extracted text of claim letters, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.casts import lenient_date, lenient_int, money
from tarnhouse.functions.columns import prevent_filter_pushdown
from tarnhouse.functions.text import (
    clean_label,
    has_label,
    extract_label_value,
    split_lines,
    words_of,
)
from tarnhouse.storage.lakehouse import Lakehouse

FIELDS = "conformed.letter_fields"
EXPENSES = "conformed.letter_expenses"

# Maps each output column to the label of the line it is parsed from.
_FIELD_LABELS = {
    "stated_claim": "Claim",
    "passenger": "Passenger",
    "flight": "Flight",
    "flight_date": "Date",
    "total": "Total",
}


def build_letter_fields(lakehouse: Lakehouse, texts: DataFrame) -> DataFrame:
    """Parse and save the fields of each readable letter. Only the first line per label is used, even if invalid."""
    fields = (
        texts.filter("readable")
        .select(
            "file_path",
            *(
                extract_label_value("doc_text", label).alias(column)
                for column, label in _FIELD_LABELS.items()
            ),
        )
        .withColumns(
            {"flight_date": lenient_date("flight_date"), "total": money("total")}
        )
    )
    return lakehouse.save(FIELDS, fields)


def build_expense_lines(lakehouse: Lakehouse, texts: DataFrame) -> DataFrame:
    """Parse and save one row per line of the form ``Expense: description | quantity | unit price``.

    Lines are numbered by array index within each document, which avoids a shuffle.
    """
    lines = F.transform(
        split_lines("doc_text"),
        lambda line, index: F.struct(line.alias("line"), index.alias("place")),
    )
    expenses = F.filter(lines, lambda entry: has_label(entry["line"], "Expense"))
    preceding_page_starts = F.filter(
        "page_starts", lambda start: start <= F.col("expense.place")
    )
    expense_fields = F.split(extract_label_value("expense.line", "Expense"), r"\|")
    expense_lines = (
        texts.filter(has_label("doc_text", "Expense"))
        .select(
            "file_path",
            "page_starts",
            F.posexplode(expenses).alias("n_before", "expense"),
        )
        .withColumn("pieces", expense_fields)
        .select(
            "file_path",
            (F.col("n_before").cast("bigint") + 1).alias("expense_no"),
            F.size(preceding_page_starts).cast("bigint").alias("page_no"),
            clean_label(F.get("pieces", 0)).alias("description"),
            F.get("pieces", 1).alias("quantity"),
            F.get("pieces", 2).alias("unit_price"),
        )
        .withColumns(
            {"quantity": lenient_int("quantity"), "unit_price": money("unit_price")}
        )
    )
    return lakehouse.save(EXPENSES, expense_lines)


def check_expense_totals(fields: DataFrame, expenses: DataFrame) -> DataFrame:
    """Reconcile each letter's expense lines with its stated total, reporting a ``verdict``."""
    cost = F.col("quantity") * F.col("unit_price")
    expense_totals = expenses.groupBy("file_path").agg(
        F.count("*").alias("n_expenses"),
        F.count(cost).alias("n_priced"),
        F.try_sum(cost).alias("itemized"),
    )
    verdict = (
        F.when(F.isnull("n_expenses"), "no_expenses")
        .when(F.col("n_priced") < F.col("n_expenses"), "unreadable_line")
        .when(F.isnull("total"), "no_total")
        .when(F.col("itemized") == F.col("total"), "adds_up")
        .otherwise("differs")
    )
    return (
        fields.join(expense_totals, "file_path", "left")
        .select(
            "file_path", "n_expenses", "itemized", "total", verdict.alias("verdict")
        )
        .fillna({"n_expenses": 0})
    )


def search_words(texts: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the documents containing all ``words`` (case-insensitive), with ``n_hits`` and the first matching line."""
    search_terms = sorted({word.lower() for word in words})
    if not search_terms or not all(word.isalpha() for word in words):
        raise ValueError(f"search words consist of letters: {words!r}")

    def find_matches(line: Column) -> Column:
        return F.filter(words_of(line), lambda word: word.isin(search_terms))

    # Prefilter with a cheap substring check so that only candidate documents are tokenized.
    for word in search_terms:
        texts = texts.filter(F.lower("doc_text").contains(word))
    first_line_no = F.array_position(
        F.transform("hits", lambda matches: F.size(matches) > 0), True
    )
    return (
        texts.withColumn(
            "hits",
            prevent_filter_pushdown(F.transform(split_lines("doc_text"), find_matches)),
        )
        .filter(F.size(F.array_distinct(F.flatten("hits"))) == len(search_terms))
        .withColumns(
            {
                "n_hits": F.size(F.flatten("hits")).cast("bigint"),
                "first_line_no": first_line_no,
            }
        )
        .withColumn(
            "first_line",
            F.element_at(split_lines("doc_text"), F.col("first_line_no").cast("int")),
        )
        .drop("hits")
    )
