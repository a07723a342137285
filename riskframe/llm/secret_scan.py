"""Secret scanning with corpus-wide ownership frequency.

Patterns only say that a string looks like a credential. Counting who holds it says more: a value in the repositories of
many owners is a copied example, while a random-looking one that a single owner holds is probably live. Values leave
their task only as SHA-256 digests.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import flat_map_texts
from riskframe.llm.documents import text_or_empty
from riskframe.operators.joins import lookup_join
from riskframe.sources.scratch import materialize

# Each kind of candidate with its pattern, whose last group is the value, and the fewest characters of a value.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "opaque": (r"([A-Za-z0-9_-]{24,})", 24),
}
# Words that documentation puts where a credential belongs.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|changeme|redacted|your|xxxx", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.8
_CANDIDATE_SCHEMA = "kind string, match_start int, start int, end int, value_hash binary, looks_live boolean"


@dataclass(frozen=True)
class OwnershipRules:
    """A value is an example once it is in ``example_repos`` repositories of ``example_owners`` owners."""

    example_owners: int = 3
    example_repos: int = 3


DEFAULT_RULES = OwnershipRules()


def scan_secrets(
    docs: DataFrame,
    repo_col: str,
    owner_col: str,
    rules: OwnershipRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_match_start: bool = False,
) -> DataFrame:
    """One row per finding: ``doc_id, kind, start, end, value_hash, n_repos, n_owners, verdict``.

    ``start`` and ``end`` are the code points of the value, with the end excluded. Matches of one kind are leftmost and
    do not overlap. The verdict is ``example`` if the value is widely copied, else ``unlikely`` if it does not look like
    a credential, else ``live`` if one owner holds it, else ``shared``. Since nothing around an ``opaque`` token calls
    it a secret, those are reported only when live. ``with_match_start`` adds ``match_start``, where the whole match
    begins: at the name for an assignment, and at ``start`` for the other kinds.

    Texts of any length are read whole, and null and empty ones hold nothing. A null owner or repository is one more
    owner or repository. Repeated rows repeat their findings but change no count, and ids are only passed on.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(repo_col).alias("repo"),
        F.col(owner_col).alias("owner"),
        text_or_empty(text_col).alias("text"),
    )
    candidates = materialize(
        flat_map_texts(texts, _extract_candidates, _CANDIDATE_SCHEMA)
    )
    judged = lookup_join(
        candidates,
        materialize(_count_repos_and_owners(candidates)),
        ["value_hash"],
        ["doc_id", "start"],
        "inner",
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= rules.example_owners)
            & (F.col("n_repos") >= rules.example_repos),
            "example",
        )
        .when(~F.col("looks_live"), "unlikely")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    places = ("match_start", "start", "end") if with_match_start else ("start", "end")
    found = ("doc_id", "kind", *places, "value_hash", "n_repos", "n_owners")
    return judged.select(*found, verdict.alias("verdict")).filter(
        "kind != 'opaque' OR verdict = 'live'"
    )


def _count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Exact distinct counts in narrowing steps, each reduced before its shuffle, so a famous value loads no task."""
    repos = candidates.select("value_hash", "owner", "repo").distinct()
    owners = repos.groupBy("value_hash", "owner").count()
    return owners.groupBy("value_hash").agg(
        F.sum("count").alias("n_repos"), F.count("*").alias("n_owners")
    )


def _extract_candidates(texts: pa.Array) -> tuple[np.ndarray, list]:
    types = (
        pa.int64(),
        pa.string(),
        pa.int32(),
        pa.int32(),
        pa.int32(),
        pa.binary(),
        pa.bool_(),
    )
    found = list(_iter_matches(texts))
    rows, *columns = (
        pa.array([match[place] for match in found], kind)
        for place, kind in enumerate(types)
    )
    return rows.to_numpy(), columns


def _iter_matches(texts: pa.Array) -> Iterator[tuple]:
    for kind, (pattern, shortest) in PATTERNS.items():
        compiled = re.compile(pattern, re.ASCII)
        # Arrow's automaton rules out most texts far faster than a search for positions would.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in compiled.finditer(texts[row].as_py()):
                value = match[compiled.groups]
                if len(value) >= shortest and (
                    (live := is_likely_secret(value)) or kind != "opaque"
                ):
                    digest = hashlib.sha256(value.encode()).digest()
                    yield row, kind, match.start(), *match.span(
                        compiled.groups
                    ), digest, live


def is_likely_secret(value: str) -> bool:
    """Whether a value mixes letters with digits, is varied enough to be random, and is no placeholder."""
    if not (
        re.search(r"[0-9]", value) and re.search(r"[A-Za-z]", value)
    ) or _PLACEHOLDER_PATTERN.search(value):
        return False
    shares = (count / len(value) for count in Counter(value).values())
    return -sum(share * math.log2(share) for share in shares) >= _MIN_BITS_PER_CHARACTER
