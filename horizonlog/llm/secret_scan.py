"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to a secret's name, access key ids and long
hexadecimal strings. Other candidates are long runs of letters, digits and
``+/_=-``. A window slides over each, and the Shannon entropy inside it is
updated from the counts of the character that leaves and the one that enters;
the limit depends on the characters the candidate uses. Their parts between
separators are measured alone too, also short ones and those without a digit.
Candidates that match the allow list are let off, and parts with a placeholder
word don't count. Everything is column functions.

Spans are given in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horizonlog.llm.rows import unpacked, whole_row

KINDS = ("assign", "access", "hex", "entropy")

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
# Per known form: its pattern, and the least length of the pattern's part in brackets.
FORMS = {
    "assign": (_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}

# Candidates that run across separators have a letter and a digit; without one they are mostly
# words and paths.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])" \
            "([A-Za-z0-9+/_=-]{20,})"
WINDOW = 20
# Parts between separators need no digit. Those shorter than the window are measured whole.
PART = "(?<![A-Za-z0-9])(?=[0-9]*[A-Za-z])([A-Za-z0-9]{16,})"
# Letters of both cases are a name like readFileByLine if few are left without its words.
ONE_CASE = "^([A-Z]?[a-z]+|[A-Z]+)$"
NAME_WORD = "(^|[A-Z])[a-z]{2,}"
LEAST_LEFT = 4
# Least bits per character in a window, by the characters that a candidate uses.
LEAST_BITS = {"^[0-9a-fA-F]+$": 2.9, ONE_CASE: 3.9, "^[0-9a-z_=-]+$": 3.5,
              "^[0-9A-Z_=-]+$": 3.5}
OTHER_LEAST_BITS = 3.7

# Strings that look random and aren't secret: UUIDs and file checksums.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^sha(1|256|384|512)-")
# Parts between separators with a placeholder word or counting.
PLACEHOLDER = "(?i)(?<![a-z0-9])(?=[a-z0-9]*?(example|sample|placeholder|dummy|changeme|" \
              "0123456789|abcdefghij))[a-z0-9]+"


def _matches(text: Column, pattern: str, least: int) -> Column:
    """``start``, ``end`` and ``value`` of every match, left to right.

    Each step matches the text from the last match's end up to and including
    the next one, so lengths add up to positions. A match whose bracketed part
    is shorter than ``least`` is dropped after it has been passed.
    """
    step = F.lit(rf"\G(?s:.*?)({pattern})")
    parts = F.arrays_zip(*(F.regexp_extract_all(text, step, F.lit(i)).alias(name)
                           for i, name in enumerate(("step", "match", "value"))))
    found = F.aggregate(
        parts, F.expr("struct(0 as at, cast(array() as "
                      "array<struct<start: int, end: int, value: string>>) as spans)"),
        lambda seen, x: F.struct(
            (seen["at"] + F.length(x["step"])).alias("at"),
            F.when(F.length(x["value"]) >= least, F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(x["step"]) - F.length(x["match"])).alias("start"),
                (seen["at"] + F.length(x["step"])).alias("end"), x["value"].alias("value")))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found)


# Strings are measured in pieces that share all but one character of a window, so every
# window lies in one piece, and the work grows with the length of the string alone.
_STEP = 64
_PIECE = rf"(?=(.{{1,{_STEP + WINDOW - 1}}})).{{1,{_STEP}}}"

# Most random window of a string: within a piece, the sum of n * log2(n) over the
# window's character counts n changes only by the character that leaves and the one
# that enters, and is least where entropy is highest.
_LEAST_SUM = f"""
array_min(transform(x.pieces, chars -> aggregate(
  sequence(1, size(chars)),
  struct(0D as sum, 1000D as least),
  (w, i) -> element_at(transform(
    array(struct(
      case when i > {WINDOW} then size(filter(slice(chars, i - {WINDOW}, {WINDOW}),
                                              c -> c = chars[i - {WINDOW} - 1])) else 0 end as out,
      case when i = 1 then 0 else size(filter(
        slice(chars, greatest(1, i - {WINDOW - 1}), least(i - 1, {WINDOW - 1})),
        c -> c = chars[i - 1])) end as held)),
    n -> element_at(transform(
      array(w.sum
            - case when n.out > 0 then n.out * log2(n.out) else 0D end
            + case when n.out > 1 then (n.out - 1) * log2(n.out - 1) else 0D end
            + (n.held + 1) * log2(n.held + 1)
            - case when n.held > 0 then n.held * log2(n.held) else 0D end),
      s -> struct(s as sum, case when i >= least(size(chars), {WINDOW}) then least(w.least, s)
                                 else w.least end as least)), 1)), 1),
  w -> w.least)))
"""


_ALLOWED = " or ".join(f"x.value rlike r'{p}'" for p in ALLOWED)
_IS_NAME = f"""(x.value rlike '^[A-Za-z]+$' and not x.value rlike '{ONE_CASE}'
                and length(regexp_replace(x.value, '{NAME_WORD}', '')) < {LEAST_LEFT})"""


def _is_random() -> str:
    """Whether a candidate's most random window reaches the limit for its characters.

    A shorter window can hold fewer bits, and its limit is lower by as much.
    """
    limits = " ".join(f"when x.value rlike r'{p}' then {b}D" for p, b in LEAST_BITS.items())
    return f"log2({WINDOW}) - {_LEAST_SUM} / least(length(x.value), {WINDOW}) " \
           f">= case {limits} else {OTHER_LEAST_BITS}D end"


def _candidates(text: Column, pattern: str, least: int) -> Column:
    """Matches and their pieces; "=" stands in place of parts with a placeholder."""
    blanked = F.transform(_matches(text, pattern, least), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.regexp_replace(x["value"], PLACEHOLDER, "=" * WINDOW).alias("value")))
    return F.transform(blanked, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        F.transform(
            # a short last piece has no window of its own
            F.filter(F.regexp_extract_all(x["value"], F.lit(_PIECE), F.lit(1)),
                     lambda p: F.length(p) >= F.least(F.length(x["value"]), F.lit(WINDOW))),
            lambda p: F.split(p, "")).alias("pieces")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: an array of (start, kind, end), by start and kind.

    ``kind`` is a position in ``KINDS``. A NULL text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_{kind}": _matches(text, *FORMS[kind]) for kind in FORMS}) \
        .withColumns({"_strings": _candidates(text, CANDIDATE, WINDOW),
                      "_parts": _candidates(text, PART, 16)}) \
        .withColumn("_settled", F.expr(
            f"coalesce(filter(transform(_strings, x -> struct(x.start, x.end, x.value, "
            f"case when {_ALLOWED} then false when {_is_random()} then true end as secret)), "
            f"x -> x.secret is not null), array())")) \
        .withColumn("_entropy", F.expr(
            f"concat(filter(_settled, x -> x.secret), transform(coalesce(filter(_parts, x -> "
            f"not exists(_settled, s -> s.start <= x.start and x.end <= s.end) "
            f"and not {_IS_NAME} and {_is_random()}), array()), "
            f"x -> struct(x.start, x.end, x.value, true as secret)))"))
    spans = [_tagged(F.col(f"_{kind}"), i) for i, kind in enumerate(KINDS)]
    return found.withColumn("spans", F.array_sort(F.concat(*spans))) \
        .select(*docs.columns, "spans")


def _tagged(matches: Column, kind: int) -> Column:
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    return F.coalesce(F.transform(matches, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))), none)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("bigint")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Put ``mask`` in place of every secret; overlapping spans are masked once.

    Other columns stay as they are, whatever their names.
    """
    found = find_secrets(docs.select("text", whole_row(docs)))
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda seen, x: F.struct(
            F.greatest(seen["at"], x["end"]).alias("at"),
            F.when(x["start"] >= seen["at"], F.concat(
                seen["out"], F.substring(F.col("text"), seen["at"] + 1, x["start"] - seen["at"]),
                F.lit(mask))).otherwise(seen["out"]).alias("out")),
        lambda seen: F.concat(seen["out"], F.substring(
            F.col("text"), seen["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))) \
        .select(*unpacked(docs, "text"))
