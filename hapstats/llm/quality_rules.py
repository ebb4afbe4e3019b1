"""Quality rules as a ledger: each rule is evaluated once, its verdict kept as one bit.

Every text gets its measurements and a ``failures`` number in which bit i is set
if rule i fails.  A policy is a named, versioned set of rules; applying one, or
asking what a rule contributes, reads the stored bits and never the texts.

Null and empty texts have no words and fail ``few_words``.  Rows are kept one to
one, repeated rows and ids included.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.text_stats import FIELDS, measure

#: Name and SQL condition of each rule's failure.  Bits follow this order: append only.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_runs", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("upper_case", "n_upper > n_lower + n_wide"),
    ("few_letters", "10 * (n_upper + n_lower + n_wide) < 6 * word_chars"),
    ("few_distinct_words", "n_distinct_words * n_distinct_words < 4 * n_words"),
)
#: Rules of each policy version.  A published version never changes.
POLICIES = {
    "base-1": ("few_words", "repeated_runs"),
    "web-1": tuple(name for name, _ in RULES),
}


def measurements(text: str) -> Column:
    """Struct of all measurements of a text column."""
    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in FIELDS)}>")
    def measured(texts: pa.Array) -> pa.Array:
        values = measure(texts)
        return pa.StructArray.from_arrays([pa.array(values[:, i].copy()) for i in range(len(FIELDS))], names=list(FIELDS))

    # Nondeterministic keeps the optimizer from measuring a text once per use of its measurements.
    return measured.asNondeterministic()(F.col(text))


def rule_bit(name: str) -> int:
    return 1 << [rule for rule, _ in RULES].index(name)


def policy_mask(policy: str) -> int:
    return sum(rule_bit(name) for name in POLICIES[policy])


def passes(failures: Column, policy: str) -> Column:
    """True where none of the policy's rules failed."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def quality_ledger(docs: DataFrame, text: str = "text", keep: str = "row") -> DataFrame:
    """One row per document: all its columns in the struct ``keep``, measurements, and ``failures``."""
    measured = docs.select(F.struct("*").alias(keep), measurements(text).alias("m")).select(keep, "m.*")
    bits = [F.when(F.expr(failed), F.lit(rule_bit(name)).cast("long")).otherwise(F.lit(0).cast("long"))
            for name, failed in RULES]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and documents that only it fails.

    The second count is what the policy would keep in addition without the rule.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bit(name)).cast("long").alias("bit"))
                                for name in POLICIES[policy]]))
    return (patterns.select("bits", "docs", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.expr("if(bits & r.bit != 0, docs, 0)")).alias("failed"),
                 F.sum(F.expr("if(bits = r.bit, docs, 0)")).alias("failed_alone")))


def accepted(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return quality_ledger(docs).filter(passes(F.col("failures"), policy)).select("row.*")
