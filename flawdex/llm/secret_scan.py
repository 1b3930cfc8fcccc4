"""Incremental secret scanning across all versions of all files.

Each text is a blob, content-addressed by its SHA-256. A persistent ledger records the rule versions
applied to each blob and their findings. A scan processes only the (blob, rule version) pairs missing
from the ledger: new content is scanned once, duplicates are skipped, and changing a rule reruns only
that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from flawdex.functions.columns import constant_array
from flawdex.llm.documents import row_hash, text_bytes
from flawdex.llm.tasks import with_computed_columns
from flawdex.operators.lookups import build_key_filter
from flawdex.sources.inputs import create_empty_df
from flawdex.sources.stored import MAX_PARTS, StoredTable
from flawdex.sources.workspace import checkpoint, staging

_FINDINGS_SCHEMA = "findings array<struct<rule: bigint, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Reports leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A hash of all fields, so any change to the rule produces a new version."""
        return int.from_bytes(hashlib.sha256(repr(astuple(self)).encode()).digest()[:7])

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f][0-9a-f]{23,}"),
)

# The base rules plus PEM private key headers, JSON Web Tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]{6,}+@"),
)


class SecretLedger:
    """Scan history stored in a directory, plus the active rules. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.table = StoredTable(spark, path)
        self._spark = spark
        self._rules = {rule.version: rule for rule in rules}

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return the findings for every input row.

        ``docs`` has a ``text`` column and any location columns, such as a path and a commit. The
        result keeps those columns, replaces the text with its ``blob`` hash, and adds ``spans``
        (kind, start, end) for the active rules, sorted by start offset and then by rule order.

        Null text is treated as the empty blob and has no spans. Duplicate rows are preserved, and
        nulls in the other columns pass through.
        """
        locations = docs.drop("text", "blob", "spans")
        location_hash = row_hash(locations).alias("place")
        hashed = checkpoint(
            docs.withColumn("blob", _content_hash()).drop("text", "spans")
        )
        key_filter = (
            build_key_filter(hashed, "blob")
            if self.table.exists()
            else lambda entries: entries
        )
        with staging(self._spark) as stage:
            pending = stage(
                self._unseen(
                    hashed.select("blob", location_hash), key_filter(self.entries())
                )
            )
            if not pending.isEmpty():
                texts = docs.select(
                    _content_hash().alias("blob"), location_hash, "text"
                )
                # Include the location in the join key to avoid skew from heavily duplicated blobs.
                self._record(texts.join(pending, ["place", "blob"]))
        # Both sides are checkpointed, so adaptive query execution can split skewed blob partitions.
        findings = hashed.join(self._spans(key_filter(self.entries())), "blob", "left")
        return findings.withColumn("spans", coalesce("spans", array()))

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with its rule versions (``rules``) and ``findings``."""
        if self.table.exists():
            return self.table.read()
        return create_empty_df(
            self._spark, f"blob binary, rules array<bigint>, {_FINDINGS_SCHEMA}"
        )

    def _unseen(self, blob_locations: DataFrame, entries: DataFrame) -> DataFrame:
        """Return each blob to scan, with one location hash (``place``) and its pending ``rules``."""
        applied_rules = flatten(collect_list("rules")).alias("scanned")
        pending_rules = array_except(self._versions(), coalesce("scanned", array()))
        return (
            blob_locations.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(entries.groupBy("blob").agg(applied_rules), "blob", "left")
            .select("blob", "place", pending_rules.alias("rules"))
            .filter(array_size("rules") > 0)
        )

    def _record(self, texts: DataFrame) -> None:
        rules = self._rules

        def find_secrets(content: bytes, rule_versions: list[int]) -> tuple:
            text = content.decode(errors="replace")
            return (
                [(v, *span) for v in rule_versions for span in rules[v].spans(text)],
            )

        scanned = with_computed_columns(
            texts, _FINDINGS_SCHEMA, find_secrets, text_bytes(), col("rules")
        )
        entries = scanned.select("blob", "rules", "findings").dropDuplicates(["blob"])
        self.table.append(entries, label=f"scan-{self.table.version() + 1}")
        self.table.compact(MAX_PARTS)

    def _spans(self, entries: DataFrame) -> DataFrame:
        kinds = constant_array((rule.kind for rule in self._rules.values()), "string")
        rank = array_position(self._versions(), col("rule")).cast("int")
        sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))

        def resolve_kind(span: Column) -> Column:
            kind = element_at(kinds, span["rank"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        return checkpoint(
            entries.select("blob", inline("findings"))
            .withColumn("rank", rank)
            .filter(col("rank") > 0)
            .groupBy("blob")
            .agg(transform(sorted_spans, resolve_kind).alias("spans"))
        )

    def _versions(self) -> Column:
        return constant_array(self._rules, "bigint")


def _content_hash() -> Column:
    return unhex(sha2(text_bytes(), 256))
