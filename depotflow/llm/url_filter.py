"""URL allowlist and blocklist filtering, using hashed expressions as in the Safe Browsing protocol.

A rule consists of a host and a path prefix. Each URL is expanded into *expressions* (combinations of
a host suffix and a path prefix), which turns rule matching into an equi-join. The join key is a
SHA-256 hash prefix, which keeps even millions of rules small enough to broadcast. The few candidate
matches are verified against the full digest, and the longest matching rule takes precedence.

Everything runs in the JVM, and the full page rows are joined only to the final verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.frames import ascii_lower, materialize, pack_row
from depotflow.operators.joins import salted_join

ALLOW, BLOCK = VERDICTS = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict")
# The longest host suffix and path prefix that a rule could match. URLs with the same stems get the same verdict.
_STEM_COLUMNS = ("host_stem", "path_stem")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return ascii_lower(host), path


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Like ``url_parts``, but canonicalise the host and path to prevent URL variants from bypassing a rule.

    Percent escapes are decoded once. User info, the port and redundant dots are stripped from the
    host. The path starts with a slash, and its empty, ``.`` and ``..`` segments are resolved.
    """

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        directory = F.regexp_replace(acc, r"(?<!/)\z", "/")
        parent = F.regexp_replace(directory, r"(?<=/)[^/]+/\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", directory)
            .otherwise(F.concat(directory, segment))
        )

    host, path = url_parts(url)
    host = percent_decode(
        F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\z", "")
    )
    labels = F.array_remove(F.split(ascii_lower(host), r"\."), "")
    return F.array_join(labels, "."), F.aggregate(
        F.split(percent_decode(path), "/"), F.lit(""), resolve_segment
    )


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse rules like ``allow example.com/en/`` from the ``value`` column produced by ``spark.read.text``.

    The verdict defaults to ``block``, so a plain list of domains is valid input. Blank lines and
    ``#`` comments are ignored.
    """
    words_df = lines.select(
        F.regexp_extract_all(
            F.substring_index("value", "#", 1), F.lit(r"\S+"), 0
        ).alias("words")
    )
    rule = F.try_element_at("words", F.lit(-1))
    verdict = F.try_element_at("words", F.lit(-2))
    return words_df.filter(F.size("words") > 0).select(
        F.substring_index(rule, "/", 1).alias("host"),
        F.regexp_extract(rule, "(?s)/.*", 0).alias("path"),
        F.coalesce(verdict, F.lit(BLOCK)).alias("verdict"),
    )


def _with_digest(expressions: DataFrame, prefix_bits: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of ``host`` and ``path``, and its leading bits as ``prefix``.

    The two are delimited by ``?``, which appears in neither.
    """
    hashed_df = expressions.withColumn(
        "digest", F.sha2(F.concat("host", F.lit("?"), "path"), 256)
    )
    prefix = F.shiftright(
        F.conv(F.substring("digest", 1, 15), 16, 10).cast("bigint"), 60 - prefix_bits
    )
    return hashed_df.withColumns(
        {"prefix": F.coalesce(prefix, F.lit(0)), "digest": F.unhex("digest")}
    )


@dataclass(frozen=True)
class UrlFilter:
    """Matches URLs against hashed rules.

    URLs are expanded only into expressions whose host label count and path length occur in the rules.
    """

    rules: DataFrame
    prefix_bits: int
    broadcasts: bool
    label_counts: Sequence[int]
    # Distinct lengths of the rule paths with and without a trailing slash, respectively.
    folder_lengths: Sequence[int]
    open_lengths: Sequence[int]

    @classmethod
    def compile(
        cls, rules: DataFrame, prefix_bits: int = 32, max_broadcast: int = 4_000_000
    ) -> UrlFilter:
        """Build a filter from ``rules`` (``host``, ``path``, ``verdict``), which may be empty or of any size.

        Rules with a null host or verdict are dropped, and a verdict other than ``allow`` or ``block``
        raises ``ValueError``. An empty host matches every host, and an empty or null path matches every
        path. If rules for the same host and path conflict, ``block`` takes precedence. Hash prefixes are
        broadcast for up to ``max_broadcast`` rules; larger rule sets use a shuffle join.
        """
        if not 1 <= prefix_bits <= 60:
            raise ValueError("need a prefix of 1 to 60 bits")
        host = ascii_lower(F.col("host")).alias("host")
        path = F.coalesce("path", F.lit("")).alias("path")
        grouped_rules = (
            rules.select(host, path, "verdict").dropna().groupBy("host", "path")
        )
        invalid_count = F.count_if(~F.col("verdict").isin(*VERDICTS)).alias("unknown")
        hashed_rules = materialize(
            _with_digest(
                grouped_rules.agg(F.max("verdict").alias("verdict"), invalid_count),
                prefix_bits,
            )
        )

        label_count = F.when(F.col("host") == "", 0).otherwise(
            F.size(F.split("host", r"\."))
        )
        is_folder = F.col("path").endswith("/")
        lengths = (
            label_count,
            F.when(is_folder, F.length("path")),
            F.when(~is_folder, F.length("path")),
        )
        rule_count, invalid_count, *lengths = hashed_rules.agg(
            F.count("*"), F.sum("unknown"), *map(F.collect_set, lengths)
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} rules have a verdict that is not one of {VERDICTS}"
            )
        return cls(
            hashed_rules,
            prefix_bits,
            rule_count <= max_broadcast,
            *map(sorted, lengths),
        )

    def judge(
        self, pages: DataFrame, default: str = ALLOW, canonical: bool = False
    ) -> DataFrame:
        """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and the ``verdict``.

        A rule matches its host and all subdomains when the URL's path starts with the rule's path. The
        longest rule takes precedence, with ties broken by the longer host. If no rule matches, ``rule``
        is null and the verdict is ``default``. If ``canonical`` is set, URLs are parsed with ``canonical_parts``.

        A null or empty URL has an empty host and path. URLs are matched in full regardless of length,
        and duplicate rows are preserved. Other columns pass through unchanged, including nulls, unless
        they share a name with a result column. Empty input produces an empty DataFrame.
        """
        parsed_df = self._with_parts(
            pages.select(pack_row(pages, *_RESULT_COLUMNS), "url"), canonical
        )
        return self._with_verdicts(parsed_df, self._winners(parsed_df), default).select(
            "row.*", *_RESULT_COLUMNS
        )

    def keep_allowed(
        self, pages: DataFrame, default: str = ALLOW, canonical: bool = False
    ) -> DataFrame:
        """Return the rows that ``judge`` allows, with their original columns. Only non-default verdicts are joined."""
        parsed_df = self._with_parts(pages.select(pack_row(pages), "url"), canonical)
        classified_df = self._with_verdicts(
            parsed_df,
            self._winners(parsed_df).filter(F.col("verdict") != default),
            default,
        )
        return classified_df.filter(F.col("verdict") == ALLOW).select("row.*")

    def _path_lengths(self, path: Column) -> Column:
        """Return the lengths of the prefixes of ``path`` that could equal a rule's path."""
        folder_lengths, open_lengths = (
            F.lit(list(lengths)).cast("array<int>")
            for lengths in (self.folder_lengths, self.open_lengths)
        )
        slash_positions = F.filter(
            folder_lengths, lambda length: F.substring(path, length, 1) == "/"
        )
        return F.concat(
            slash_positions,
            F.filter(open_lengths, lambda length: length <= F.length(path)),
        )

    def _with_parts(self, df: DataFrame, canonical: bool) -> DataFrame:
        host, path = (canonical_parts if canonical else url_parts)(F.col("url"))
        host_stem = F.substring_index("host", ".", -max(self.label_counts, default=0))
        path_stem = F.left(
            "path", F.coalesce(F.array_max(self._path_lengths(F.col("path"))), F.lit(0))
        )
        return df.withColumns({"host": host, "path": path}).withColumns(
            dict(zip(_STEM_COLUMNS, (host_stem, path_stem)))
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the best ``rule`` and its ``verdict`` for each (``host_stem``, ``path_stem``) that has a match."""
        suffixes = F.array(
            *(
                F.substring_index("host_stem", ".", -label_count)
                for label_count in self.label_counts or [0]
            )
        )
        expressions = (
            df.select(
                *_STEM_COLUMNS, F.explode(F.array_distinct(suffixes)).alias("host")
            )
            .withColumn("length", F.explode(self._path_lengths(F.col("path_stem"))))
            .withColumn("path", F.left("path_stem", "length"))
        )
        candidates = _with_digest(expressions, self.prefix_bits).select(
            *_STEM_COLUMNS, "prefix", F.col("digest").alias("asked")
        )
        if self.broadcasts:
            candidates = candidates.join(
                F.broadcast(self.rules.select("prefix")), "prefix", "left_semi"
            )
        matches = salted_join(
            candidates.distinct(), self.rules, ["prefix"], _STEM_COLUMNS
        ).filter("asked = digest")
        rule = F.concat("host", "path")
        best_match = F.max(
            F.struct(F.length(rule), F.length("host"), rule.alias("rule"), "verdict")
        ).alias("winner")
        return (
            matches.groupBy(*_STEM_COLUMNS)
            .agg(best_match)
            .select(*_STEM_COLUMNS, "winner.rule", "winner.verdict")
        )

    def _with_verdicts(
        self, df: DataFrame, best_matches: DataFrame, default: str
    ) -> DataFrame:
        if default not in VERDICTS:
            raise ValueError(f"the default must be one of {VERDICTS}")
        # Materialise the verdicts so Spark knows their size and shuffles the pages only if they are too large to broadcast.
        # In that case, salting by partition id mitigates skew from duplicate URLs.
        df = df.withColumn("task", F.spark_partition_id())
        return salted_join(
            df, materialize(best_matches), _STEM_COLUMNS, ["task"], "left"
        ).fillna(default, "verdict")
