"""Allow or block URLs using host and path rules, scaling to many millions of rules.

The rules are stored in a memory-mapped ``digest_array``, so pages are filtered without a shuffle. Matching
first looks up the URL's host and each parent domain to get the lengths of the paths that have rules
there, then looks up only the path prefixes of those lengths.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.digest_array import DigestArray, build_digest_array
from itinera.session import drop_materialized, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Neither character can appear in a host or path, so they unambiguously delimit the host in the two entry types.
_LENGTHS, _RULE = "#", "?"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is absent."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


@dataclass(frozen=True)
class UrlRules:
    """Indexed URL rules, valid in the session that built them."""

    entries: DigestArray
    longest_host: int

    def _domains(self, host: str) -> Iterator[str]:
        """Return the host and its parent domains, truncating the host to just over the longest rule host."""
        labels = host[-self.longest_host - 1 :].split(".")
        return (".".join(labels[start:]) for start in range(len(labels)))

    def longest_fits(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the longest matching ``rule`` and its ``verdict`` per host and path, or null. Runs inside a task."""
        paths = paths.to_pylist()
        domains = [
            (row, domain)
            for row, host in enumerate(hosts.to_pylist())
            for domain in self._domains(host)
        ]
        prefix_lengths = self.entries.get([domain + _LENGTHS for _, domain in domains])
        candidates = [
            (row, domain, paths[row][:length])
            for (row, domain), lengths in zip(domains, prefix_lengths, strict=True)
            if lengths
            for length in map(int, lengths.split(","))
            if length <= len(paths[row])
        ]
        candidates.sort(
            key=lambda candidate: (
                len(candidate[1]) + len(candidate[2]),
                len(candidate[1]),
            )
        )
        verdicts = self.entries.get(
            [domain + _RULE + path for _, domain, path in candidates]
        )
        matches = {
            row: (domain + path, verdict)
            for (row, domain, path), verdict in zip(candidates, verdicts)
            if verdict
        }
        match_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        return pa.array([matches.get(row) for row in range(len(paths))], match_type)


def index_rules(
    rules: DataFrame, max_bytes: int = 16 << 30, key_bits: int = 64
) -> UrlRules:
    """Index a table of ``host``, ``path`` and ``verdict``, using at most ``max_bytes`` of disk per executor.

    A null path is treated as empty and matches every URL on its host. Rules with no host, or with a verdict
    other than allow or block, are ignored. If a rule appears with both verdicts, block takes precedence.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    deduplicated = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("value")
    )
    deduplicated, max_lengths = materialize_with_metrics(
        deduplicated, host=F.max(F.length("host"))
    )
    rule_entries = deduplicated.select(
        F.concat("host", F.lit(_RULE), "path").alias("string"), "value"
    )
    lengths = F.concat_ws(",", F.collect_set(F.length("path").cast("string")))
    host_entries = deduplicated.groupBy(
        F.concat("host", F.lit(_LENGTHS)).alias("string")
    ).agg(lengths.alias("value"))
    entries = build_digest_array(rule_entries.union(host_entries), max_bytes, key_bits)
    drop_materialized(deduplicated)
    return UrlRules(entries, max_lengths["host"] or 0)


def with_url_verdicts(
    pages: DataFrame, rules: UrlRules, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict``, without a shuffle.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    wins, with ties going to the longer host. If no rule matches, as for a null URL, the rule
    is null and the verdict is ``default``. Rows are evaluated independently.
    """

    def find_longest_matches(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return rules.longest_fits(hosts, paths)

    host, path = parse_host_and_path(F.col(url_column))
    rule_match = F.arrow_udf(find_longest_matches, "rule string, verdict string")(
        host, path
    )
    verdict = F.coalesce(rule_match["verdict"], F.lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": rule_match["rule"], "verdict": verdict}
    )
