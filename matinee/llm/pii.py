"""Detect and redact PII using only Spark's built-in functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower their score. The patterns never backtrack far or recurse, and offsets come from
prefix sums, so the cost scales with text length even when the text is one long word or number.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

_SPAN_ARRAY_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# A number that follows one of these words is less likely to be PII.
_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "version",
    "build",
    "sample",
    "dummy",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression that must not match the empty string, and ``confirm``
    validates the matched text. ``score`` is the base score, before adjusting for ``context`` words
    and negative context words. Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits passes the Luhn checksum."""

    def luhn_term(position: Column) -> Column:
        digit = substring(digits, -position, 1).cast("int")
        return (
            when(position % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    positions = sequence(lit(1), length(digits))
    return (
        aggregate(positions, lit(0), lambda acc, position: acc + luhn_term(position))
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN is 1 modulo 97, with its first four characters moved last and letters mapped to 10-35."""
    rearranged = regexp_replace(account, "^(.{4})(.*)", "$2$1")
    values = transform(
        _extract_all_matches(rearranged, "[A-Z0-9]"),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _passes_mod_23(number: Column) -> Column:
    # Check letters for Spanish identity numbers (DNI), indexed by remainder.
    check_letters = lit("TRWAGMYFPDXBNJZSQVHLCKE")
    return substring(
        check_letters, _extract_digits(number).cast("int") % 23 + 1, 1
    ) == substring(number, -1, 1)


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    return _let(
        _extract_digits(found),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_ip(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


_CARD_SUFFIX_PATTERN = r"[0-9]{3}(?:[0-9]{11,12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "fax",
    "call",
    "telefon",
    "teléfono",
    "téléphone",
)

# High-confidence recognizers, whose matches are reported regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        # A match can only start at the beginning of a run of local-part characters, or where the last match ended.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: lit(True),
        0.9,
        ("email", "mail", "contact", "correo", "courriel"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.75,
        ("ip", "address", "host", "server", "client", "login"),
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.8, _CARD_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: length(_extract_digits(found)).between(9, 15),
        0.75,
        _PHONE_WORDS,
        needs="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # The base card pattern also consumes an adjacent expiry date or other number, and then fails the checksum.
    Recognizer(
        "card_amid_digits",
        rf"[2-6](?<![0-9].)(?:(?<=[0-9][ -].){_CARD_SUFFIX_PATTERN}(?![0-9])|{_CARD_SUFFIX_PATTERN}(?=[ -][0-9]))",
        _is_card,
        0.5,
        _CARD_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        passes_mod_97,
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "dni",
        r"[0-9](?<!\w.)[0-9]{7}-?[A-Z](?!\w)",
        _passes_mod_23,
        0.55,
        ("dni", "nif", "documento"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda found: ~found.rlike("^(000|666|9)|-00-|0000$"),
        0.4,
        ("ssn", "social security", "taxpayer"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![\w+.-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda found: _extract_digits(found).rlike("^...[2-9]"),
        0.35,
        _PHONE_WORDS,
    ),
)


def personal_data_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the validated PII spans that score at least ``threshold``, sorted by ``start`` and then ``rank``.

    Each span has ``start`` and exclusive ``end`` in code points, its recognizer's ``kind`` and ``rank``
    (list index), and a ``score``. Each recognizer takes its leftmost non-overlapping matches, and a match
    that fails validation is dropped entirely. Spans of different kinds may overlap. Null text has no spans.
    """

    def find_spans(valid_text: Column) -> Column:
        spans = concat(
            *(
                _scored_spans(valid_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        return sort_array(F.filter(spans, lambda span: span["score"] >= threshold))

    return _let(make_valid_utf8(coalesce(text, lit(""))), find_spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``<EMAIL>``. ``spans`` must be sorted by start.

    Overlapping spans are merged and take the tag of the first. Null text stays null.
    """

    def replace_spans(found: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder does not strip one that belongs to the text.
            encoded = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return decode(encoded, "UTF-32")

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(found, render_gap_and_tag), ""), suffix)

    def apply_redactions(found: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be located without scanning the text before it.
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        max_ends = _prefix_scan(found["end"], greatest)
        redacted = _let(
            utf32,
            lambda bound: _let(
                max_ends, lambda ends: replace_spans(found, bound, ends)
            ),
        )
        return when(size(found) > 0, redacted).otherwise(text)

    return _let(spans, apply_redactions)


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per match, with a null score if it fails validation. Offsets come from gap and match lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            found = get(matches, index)
            score = _score(recognizer, get(gaps, index), get(gaps, index + 1))
            return struct(
                (end - length(found)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.confirm(found), score).alias("score"),
            )

        end_deltas = transform(
            matches, lambda found, index: length(get(gaps, index)) + length(found)
        )
        return transform(
            _prefix_scan(end_deltas, lambda left, right: left + right), build_span
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, _let(gaps, lambda bound: locate_matches(matches, bound))
        )

    spans = when(
        text.contains(recognizer.needs),
        _let(_extract_all_matches(text, recognizer.pattern), matches_to_spans),
    )
    return coalesce(spans, array().cast(_SPAN_ARRAY_TYPE))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def score_context(context: Column, words: Sequence[str], weight: float) -> Column:
        return when(
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b"), weight
        ).otherwise(0)

    before = F.right(before, lit(_CONTEXT_CHARACTERS))
    after = F.left(after, lit(_CONTEXT_CHARACTERS))
    boost = score_context(concat_ws(" ", before, after), recognizer.context, _SUPPORT)
    return least(
        F.round(
            recognizer.score
            + boost
            - score_context(before, _NEGATIVE_CONTEXT_WORDS, _DOUBT),
            6,
        ),
        lit(1.0),
    )


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in log2(n) steps, doubling the stride each step."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, index: combine(
                total, zeroifnull(get(totals, index - stride))
            ),
        )

    def scan(bound: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound) + 1).cast("int")), bound, scan_step
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced, even inside loops."""
    return transform(array(value), lambda bound: body(bound))[0]
