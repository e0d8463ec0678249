"""Document quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger stores one failure bit
per rule next to the measured numbers, so that a policy (a versioned choice of
rules) is a bit mask, and asking what a rule contributes is a bitwise
aggregation over the ledger instead of another pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import with_value, words_of

WINDOW = 8  # words in a window that counts as repeated when found twice
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when the SQL ``condition`` over the measurements holds."""

    name: str
    condition: str


# The position of a rule is its bit.  Append new rules; never reorder them.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 2 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
)
BASE_RULES = ("too_few_words", "repeated_windows")

# Versioned policies: the rules that reject a document.  ``duplicate_lines`` is only
# recorded: short clean texts with a repeated greeting or signature fail it too.
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "long_words", "short_words", "many_symbols"),
}


def rule_mask(names: tuple[str, ...]) -> int:
    """The ledger bits of the named rules."""
    bits = {r.name: 1 << i for i, r in enumerate(RULES)}
    return sum(bits[n] for n in set(names))


def _with_measures(df: DataFrame, text: str) -> DataFrame:
    """Add ``_m``, a struct of the measurements of column ``text``."""
    body = F.coalesce(F.col(text), F.lit(""))
    df = with_value(df, "_words", words_of(F.col(text)))
    df = with_value(df, "_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = with_value(df, "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_words")
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW))),
    )
    df = with_value(df, "_windows", windows)
    # Only texts with a repeated window pay for the sort that locates the repeats.
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
    )
    df = with_value(df, "_placed", placed)

    def repeated(p: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["h"], F.get("_placed", i + 1)["h"]
        return F.coalesce(p["h"] == before, F.lit(False)) | F.coalesce(p["h"] == after, F.lit(False))

    starts = F.array_sort(F.transform(F.filter("_placed", repeated), lambda p: p["at"]))
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate(
        starts,
        zero,
        lambda a, s: F.struct(
            (a["covered"] + s + WINDOW - F.greatest(a["end"], s)).alias("covered"), (s + WINDOW).alias("end")
        ),
        lambda a: a["covered"],
    )
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )
    return with_value(df, "_m", measures).drop("_words", "_lines", "_hashes", "_windows", "_placed")


def quality_ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One ledger row per document: columns ``keep``, the measurements and ``failed_bits``.

    A null or empty text has no words and no lines, so it fails
    ``too_few_words``.  Repeated rows each get their own ledger row.  Columns
    of ``docs`` other than ``keep`` and ``text`` are not read.
    """
    df = docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)], F.col(text).alias("_text"))
    df = _with_measures(df, "_text")
    flat = df.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], *[F.col(f"_m.{m}").alias(m) for m in MEASURES])
    bits = sum((F.when(F.expr(r.condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)), F.lit(0))
    return flat.withColumn("failed_bits", bits.cast("long"))


def rejected_by(policy: str, failed_bits: str | Column = "failed_bits") -> Column:
    """True where the ledger bits fail a rule of the named policy."""
    bits = F.col(failed_bits) if isinstance(failed_bits, str) else failed_bits
    return bits.bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) != 0


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Add ``base_failed`` (a base rule failed), ``kept`` and ``policy`` to a ledger."""
    return ledger.select(
        "*",
        rejected_by("v1").alias("base_failed"),
        (~rejected_by("v1") & ~rejected_by(policy)).alias("kept"),
        F.lit(policy).alias("policy"),
    )


def rule_ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted per distinct bit pattern, of which there are at
    most two to the number of rules, whatever the number of documents.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = (
        ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
        for i, r in enumerate(RULES) if r.name in POLICIES[policy]
    ])
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their columns unchanged."""
    names = docs.columns
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col("text").alias("_text"))
    m = _with_measures(df, "_text")
    flat = m.select("_row", *[F.col(f"_m.{c}").alias(c) for c in MEASURES])
    wanted = rule_mask(BASE_RULES + POLICIES[policy])
    failed = [F.expr(r.condition) for i, r in enumerate(RULES) if wanted & (1 << i)]
    for condition in failed:
        flat = flat.where(~condition)
    return flat.select("_row.*")
