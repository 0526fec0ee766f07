"""Credentials in texts: known patterns, and literals assigned to names that speak of secrets."""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from verdant.llm.text import byte_slices, map_texts, place_of, with_texts

KINDS = ("assign", "access", "hex", "named")  # the order of spans with the same start

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A declared type between a name and "=": after a colon, or as Go and C write it. Type names have no digits, unlike most secrets.
TYPE = r"""(?:[?!]?[^\S\n]*+:[^\S\n]*+[&*]?(?:'[a-z_]++[^\S\n]++)?(?:mut[^\S\n]++)?TERM(?:[^\S\n]*+\|[^\S\n]*+TERM)*+|[^\S\n]++(?:\*?string|\[\](?:byte|rune))|\[\d*+\])[^\S\n]*+(?==(?![=>]))"""
TYPE = TYPE.replace("TERM", r"""[A-Za-z_]++(?:(?:\.|::)[A-Za-z_]++)*+(?:[\[<][^\n=:"]{0,80}[\]>]|\[\])?[?!]?""")
# A string literal of common languages, with its prefix; the value is in the group that matched last.
QUOTED = r"""(?:[bBfFrRuU]{1,2}|[@$L]{1,2})?(?:\"""((?:[^"\\\n]|\\.|"(?!""))++)\"""|'''((?:[^'\\\n]|\\.|'(?!''))++)'''|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`)"""
# What may stand before it: a call with the name of a setting whose default it is, another variable that it replaces, or a bracket around it alone
BEFORE = r"""(?:[A-Za-z_][\w.]*+\(\s*+(?:"[^"\n]*+"|'[^'\n]*+')\s*+,\s*+|[A-Za-z_][\w.]*+[^\S\n]*+(?:\|\||\?\?|or\b)[^\S\n]*+|\(\s*+(?=\w?(?:"[^"\n]*+"|'[^'\n]*+')\s*+\)))?"""
# name, type, operator, then a literal or a bare value up to white space, punctuation or the next parameter of a web address. A call is no value.
PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)(?:""" + TYPE + r"""|["'\]]{0,2}[^\S\n]*+)(?::=|=>|[:=](?!=))[^\S\n]*+(?:""" + BEFORE + QUOTED
                  + r"""|(?![A-Za-z_][\w.]*+\()(?P<bare>(?:(?!&[\w.-]++=)[^\s"'`,;(){}\[\]<>])++))""")
# Names that get their literal without an operator: macros, setters and XML elements
OTHER_PAIRS = (
    re.compile(r"#[^\S\n]*+define[^\S\n]++([A-Za-z_]\w*+)[^\S\n]++\(?" + QUOTED),
    re.compile(r"(?<![A-Za-z0-9])((?:set|with)[A-Z_]\w*+)\(\s*+" + QUOTED + r"\s*+\)"),
    re.compile(r"<([A-Za-z_][\w.:-]*+)>\s*+(?P<bare>[^\s<>]++)\s*+</"),
)
ADDRESS = re.compile(r"""://[^\s:/@"'<>]*+:([^\s/@"'<>]++)@""")  # a password before the host
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

# How strongly a part of a name speaks of a secret; "key" does so beside one of the qualifiers.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.6, "secret": 1.0, "token": 0.9, "credential": 0.9,
             "credentials": 0.9, "apikey": 1.0, "auth": 0.6, "bearer": 0.8, "signature": 0.6}
QUALIFIERS = {"api", "access", "private", "secret", "encryption", "signing", "master", "account", "service"}
PLACEHOLDER = re.compile(r"(?i)(?:change|replace|your|example|sample|dummy|placeholder|none|null|true|false|undefined|redacted|todo)|[x*.\-_]+$|[$<%\[{]")


class Secret(NamedTuple):
    """A found secret: the characters start to end, of which those from ``value`` to ``value_end`` are the secret itself."""

    start: int
    kind: str
    end: int
    value: int
    value_end: int
    score: float


def name_score(name: str) -> float:
    """0 to 1: how surely a variable of this name holds a secret."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    key = 1.0 if "key" in parts and QUALIFIERS & set(parts) else 0.0
    return max([key, *(SENSITIVE.get(p, 0.0) for p in parts)])


def literal_score(value: str, quoted: bool = True) -> float:
    """0 to 1: how much a literal looks like a credential and not like a word or a placeholder.

    With two classes of characters it passes for every name in SENSITIVE, with one only for
    the surest names. A bare value without digits may be a word or another variable, and counts less.
    """
    if len(value) < 8 or any(c.isspace() for c in value) or PLACEHOLDER.match(value):
        return 0.0
    classes = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    varied = len(set(value)) >= min(8, len(value) * 0.5)
    sure = quoted or any(c.isdigit() for c in value)
    return ((0.0, 0.6, 0.9, 1.0, 1.0) if sure else (0.0, 0.3, 0.8, 1.0, 1.0))[classes] * (1.0 if varied else 0.5)


def named_literals(text: str) -> Iterator[tuple[str, int, int, int, int, bool]]:
    """Each name with the literal that it gets: where the pair and the value begin and end, and whether the value is quoted.

    A name that takes the value of an earlier one comes with that one's literal.
    """
    constants: dict[str, tuple[int, int, int, int, bool]] = {}
    for match in PAIR.finditer(text):
        literal = (*match.span(), *match.span(match.lastindex), match.lastgroup != "bare")
        if match["bare"]:
            literal = constants.get(match["bare"], literal)
        constants[match[1]] = literal
        yield match[1], *literal
    for pattern in OTHER_PAIRS:
        for match in pattern.finditer(text):
            yield match[1], *match.span(), *match.span(match.lastindex), match.lastgroup != "bare"
    for match in ADDRESS.finditer(text):
        if match[1].lower() not in SENSITIVE:  # "user:password@host" explains the form
            yield "password", *match.span(), *match.span(1), True


def assigned_secrets(text: str, threshold: float, known: Set[int] = frozenset()) -> Iterator[Secret]:
    """Literals whose name, or the name of a later constant that takes their value, speaks of a secret.

    Where a value starts at one of the places in ``known``, its name alone decides.
    """
    for name, start, end, value, value_end, quoted in named_literals(text):
        score = name_score(name)
        score = score and score * (1.0 if value in known else literal_score(text[value:value_end], quoted))
        if score >= threshold:
            yield Secret(start, "named", end, value, value_end, score)


def find_secrets(text: str | None, threshold: float) -> list[Secret]:
    """All secrets of a text, by start and kind. A literal inside a pattern's match is reported once, as that match; a longer one as well."""
    if not text:
        return []
    found = [Secret(m.start(), "access", m.end(), m.start(), m.end(), 1.0) for m in ACCESS.finditer(text)]
    found += [Secret(m.start(), "hex", m.end(), m.start(), m.end(), 1.0) for m in HEX.finditer(text)]
    found += [Secret(m.start(), "assign", m.end(), m.start(1), m.end(1), 1.0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    taken = sorted((s.value, s.value_end) for s in found)
    for own in sorted(set(assigned_secrets(text, threshold, {s.value for s in found}))):
        if not any(a <= own.value and own.value_end <= b for a, b in taken):
            found.append(own)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def secret_spans(docs: DataFrame, threshold: float = 0.5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: id and secrets, an array of (start, end, kind, score) in code points, by start.

    Kinds: ``assign`` (a password, secret, token or key assigned in place), ``access`` (cloud access
    keys), ``hex`` (long hexadecimal strings), and ``named``, a literal found by lexing
    assignments, macros, setters, XML elements and addresses with a password. There, names are split into parts and scored, and a constant that is
    assigned to a telling name later on counts with its own literal.

    One row per input row. A null or empty text has no secrets. Other columns are not read.
    """

    def kernel(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"start": s.start, "end": s.end, "kind": s.kind, "score": s.score} for s in find_secrets(t, threshold)] for t in part.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])))], names=[id, "secrets"])

    return map_texts(docs, [id, text], kernel, f"`{id}` {docs.schema[id].dataType.simpleString()}, secrets array<struct<start:long,end:long,kind:string,score:double>>")


def without_secrets(text: str, found: list[Secret], mark: str) -> str:
    """The text with each secret value replaced by ``mark``."""
    parts, at = [], 0
    for value, end in sorted((s.value, s.value_end) for s in found):
        if value >= at:
            parts += [text[at:value], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, threshold: float = 0.5, mark: str = "[REDACTED]", text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """Replace every secret that ``secret_spans`` would find by ``mark``, and keep all rows and columns.

    Names and the text around stay. Texts without secrets stay as they are. The column
    ``length`` is set to the new number of characters, if the table has it.
    """
    at, length_at = place_of(docs, text), place_of(docs, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, at):
                found = {row: (own, secrets) for row, own in enumerate(part.column(at).to_pylist()) if (secrets := find_secrets(own, threshold))}
                yield with_texts(part, {row: without_secrets(own, secrets, mark) for row, (own, secrets) in found.items()}, at, length_at)

    return docs.mapInArrow(run, docs.schema)
