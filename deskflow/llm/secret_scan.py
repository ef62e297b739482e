"""Secrets in every stored version of a text, scanned once per content.

Every version is addressed by the digest of its content. A ledger records which
content was scanned under which version of which rule, and what was found, so a
run scans only pairs it has not seen. Findings are joined back to every path
that ever held the content. All steps are DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.columns import unused_names
from deskflow.sources.runs import append_run, read_runs


@dataclass(frozen=True)
class Rule:
    """A secret's pattern. Only matches whose ``group`` has ``least`` characters
    count; others still take up their text. Raise ``version`` with any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches: (start, end) in code points, end exclusive.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda part: F.length(part).cast("bigint"))
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m).cast("bigint"))
    counted = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                          lambda m: F.length(m) >= rule.least)
    matches = F.arrays_zip(F.slice(gaps, 1, F.size(lengths)).alias("gap"), lengths.alias("size"),
                           counted.alias("counts"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + match["size"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["counts"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(matches, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def blob_id(text_col: str) -> Column:
    """The address of a content; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_contents(versions: DataFrame, ledger: str, text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents of ``versions`` that ``ledger`` lacks, and return all
    contents with secrets that the ledger knows: (blob, findings).

    ``ledger`` is a folder that grows by one committed run per scan. Contents are
    combined before they are shuffled, so many copies of one cost little.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    seen = (read_runs(spark, ledger, LEDGER).where(F.col("rule").isin([rule.key for rule in rules]))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    contents = (versions.select(blob_id(text_col).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
                .groupBy("blob").agg(F.first("text").alias("text")))
    unseen = (contents.join(seen, "blob", "left")
              .withColumn("todo", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("todo") > 0))
    results = F.array(*[
        F.struct(F.lit(rule.key).alias("rule"),
                 F.when(F.array_contains("todo", rule.key), rule_spans(F.col("text"), rule)).alias("spans"))
        for rule in rules])
    append_run(unseen.select("blob", F.inline(results)).where("spans IS NOT NULL"), ledger)

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    kinds = F.create_map(*[F.lit(x) for rule in rules for x in (rule.key, rule.kind)])
    found = (read_runs(spark, ledger, LEDGER)
             .where(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"])
             .select("blob", F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"), order[F.col("rule")].alias("place"),
                 kinds[F.col("rule")].alias("kind"))).alias("spans"))
             .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("findings")))
    by_start = F.transform("findings", lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"]))
    return found.select("blob", F.transform(F.array_sort(by_start), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("findings"))


def scan(versions: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What every row of ``versions`` holds: (path, blob, findings).

    ``findings`` lists (start, end, kind) by start, then by the order of the
    rules. It is empty for clean texts and for null texts, which count as empty.
    Repeated rows are returned as often as given, and a null path stays null.
    """
    found = scan_contents(versions, ledger, text_col, rules)
    paths = versions.select(F.col(path_col), blob_id(text_col).alias("blob"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return paths.join(found, "blob", "left").select(path_col, "blob", F.coalesce("findings", none).alias("findings"))


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch of secrets replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        out.otherwise(state["out"]).alias("out"))

    return F.aggregate(findings, start, step,
                       lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))


def redact_secrets(docs: DataFrame, ledger: str, text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced; other texts, null ones
    included, and all other columns stay as they are."""
    blob, findings = unused_names(docs, "blob", "findings")
    found = scan_contents(docs, ledger, text_col, rules).withColumnsRenamed({"blob": blob, "findings": findings})
    clean = F.when(F.col(findings).isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col(findings)))
    return (docs.withColumn(blob, blob_id(text_col)).join(found, blob, "left")
            .withColumn(text_col, clean).select(docs.columns))
