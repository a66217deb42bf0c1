"""Allow or block URLs using wildcard rules, all matched in a single pass by a bit-parallel automaton."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    translate,
)

from crm_lake.llm.frames import configure_python_workers
from crm_lake.llm.shift_and import GlobAutomaton

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """Matches a `path` prefix on `host` and its subdomains. Both support `?` and `*`; `path` also supports `**`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")
        if "/" in self.host or "**" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"Not a host and a path: {self.host!r}, {self.path!r}")

    @property
    def name(self) -> str:
        return self.host.translate(_LOWER_CASE) + self.path

    def patterns(self) -> list[str]:
        """Return globs for the canonical URL, whose leading dot lets one pattern match a host and its subdomains."""
        return (
            [f"*.{self.name}**"]
            if self.path
            else [f"*.{self.name}", f"*.{self.name}/**"]
        )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and its `verdict` (`default` if none match).

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and fragment.
    Ties prefer block rules, then the earlier rule. A null URL, or one without `://`, has an empty host and path.
    All rows are preserved, including duplicates, and existing columns with the four output names are replaced.
    URLs are never truncated. Requires no shuffle.
    """
    configure_python_workers(pages.sparkSession)
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    rule_by_pattern = [rule for rule in ranked_rules for _ in rule.patterns()]
    automaton = GlobAutomaton(
        [pattern for rule in ranked_rules for pattern in rule.patterns()]
    )
    outcomes = pa.array(
        [(None, default), *((rule.name, rule.verdict) for rule in rule_by_pattern)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(canonical_urls) + 1)

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    outcome = match_rules(concat(lit("."), host, path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )
