"""Judge URLs by wildcard rules, all rules at once.

A rule is a glob over the canonical address ``.host/path``: the host in lower
case behind a dot, then the path as written, without query and fragment. ``*``
stands for any characters but ``/``, ``**`` for any at all. The leading dot lets
``*.example.org/**`` fit the host and all of its subdomains.

The rules are compiled into one automaton whose states are single bits, packed
into 64-bit words. A step over one character is a shift and a few masks, however
many rules there are, and a batch of addresses takes each step together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import lower_ascii, read_table

# (host and start of path, verdict). A rule fits its host, all subdomains, and
# every path that starts so. The longest rule that fits decides.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# Globs that judge addresses which no site rule fits; without any, they pass.
BLOCKED_GLOBS = ["*spam*/**", "*.cheap-pills.*/**", "*casino*/**", "*.xxx/**", "**/wp-login.php"]


def site_glob(rule: str) -> str:
    return f"*.{rule}**"


@dataclass(frozen=True)
class GlobAutomaton:
    """Bit masks with one row per 64-bit word of states. ``step`` and ``stay``
    have a column per byte value: states entered from the one before on that
    byte, and states that a wildcard holds. ``final`` lists each glob's last
    state."""

    begin: np.ndarray
    step: np.ndarray
    stay: np.ndarray
    final: np.ndarray

    @staticmethod
    def compile(globs: list[str]) -> GlobAutomaton:
        states: list[tuple[int, int]] = []  # byte that enters (-1: a glob's start), wildcard held
        final = []
        for glob in globs:
            own, rest = [[-1, 0]], glob.encode()
            while rest:
                stars = len(rest) - len(rest.lstrip(b"*"))
                if stars:
                    own[-1][1] = max(own[-1][1], min(stars, 2))
                    rest = rest[stars:]
                else:
                    own.append([rest[0], 0])
                    rest = rest[1:]
            states += map(tuple, own)
            final.append(len(states) - 1)
        words = len(states) // 64 + 1
        begin = np.zeros(words, np.uint64)
        step, stay = np.zeros((words, 256), np.uint64), np.zeros((words, 256), np.uint64)
        for at, (byte, held) in enumerate(states):
            word, bit = at // 64, np.uint64(1) << np.uint64(at % 64)
            if byte < 0:
                begin[word] |= bit
            else:
                step[word, byte] |= bit
            if held:
                stay[word] |= bit
                if held == 1:
                    stay[word, ord("/")] &= ~bit
        return GlobAutomaton(begin, step, stay, np.array(final, np.int64))

    def matches(self, addresses: list[bytes]) -> np.ndarray:
        """A row per address and a column per glob: whether it fits whole."""
        lengths = np.array([len(a) for a in addresses], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1][order]
        text = np.frombuffer(b"".join(addresses), np.uint8)
        state = np.repeat(self.begin[:, None], len(addresses), axis=1)
        running = len(addresses)
        for at in range(int(lengths.max(initial=0))):
            while lengths[order[running - 1]] <= at:
                running -= 1
            byte = text[starts[:running] + at]
            now = state[:, :running]
            moved = now << np.uint64(1)
            moved[1:] |= now[:-1] >> np.uint64(63)
            state[:, :running] = (moved & self.step[:, byte]) | (now & self.stay[:, byte])
        bits = state[self.final // 64] >> (self.final % 64).astype(np.uint64)[:, None] & np.uint64(1)
        found = np.empty((len(addresses), len(self.final)), bool)
        found[order] = bits.T.astype(bool)
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None,
               blocked: list[str] | None = None) -> DataFrame:
    """``pages`` as a struct ``row``, with ``host``, ``path``, ``rule`` (the
    longest that fits, or null) and ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``.
    A null URL and one without ``://`` have an empty host and path.
    """
    rules = SITE_RULES if rules is None else rules
    longest = sorted(rules, key=lambda r: -len(r[0]))
    names = np.array([*(r for r, _ in longest), None], object)
    globs = BLOCKED_GLOBS if blocked is None else blocked
    automaton = GlobAutomaton.compile([*(site_glob(r) for r, _ in longest), *globs])
    verdicts = np.array([v for _, v in longest] + ["allow", "block"], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(address: pd.Series) -> pd.DataFrame:
        found = automaton.matches(address.tolist())
        # A host without a path is blocked like the same host with "/".
        bare = np.flatnonzero([b"/" not in a and a != b"." for a in address])
        if len(bare):
            found[bare, len(longest):] = automaton.matches([address.iloc[k] + b"/" for k in bare])[:, len(longest):]
        sites = found[:, :len(longest)]
        best = np.where(sites.any(axis=1), sites.argmax(axis=1) if longest else 0, len(longest))
        bad = (best == len(longest)) & found[:, len(longest):].any(axis=1)
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best + bad]})

    after = F.when(F.instr("url", "://") > 0, F.substring_index(F.expr("substr(url, instr(url, '://') + 3)"), "#", 1))
    bare = F.coalesce(F.substring_index(after, "?", 1), F.lit(""))
    split = pages.select(F.struct("*").alias("row"), bare.alias("bare"))
    host = F.substring_index("bare", "/", 1)
    split = split.select("row", lower_ascii(host).alias("host"),
                         F.expr("substr(bare, length(substring_index(bare, '/', 1)) + 1)").alias("path"))
    address = F.concat(F.lit("."), F.col("host"), F.col("path")).cast("binary")
    return split.select("row", "host", "path", judge(address).alias("found")).select("row", "host", "path", "found.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
