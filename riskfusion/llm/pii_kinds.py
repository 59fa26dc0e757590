"""PII type definitions: regexes that extract candidate spans, and labeling functions (labelers) that vote on them.

A labeler takes a match with its context and returns 1 (PII), -1 (not PII) or 0 (abstain). The regexes use possessive
quantifiers and match only from the start of a run, so long runs of letters or digits are scanned in linear time.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]
Validator = Callable[[Column], Column]

# Gazetteers: common English, German, French and Spanish names, and the prefixes and suffixes of valid identifiers.
GIVEN_NAMES = (
    "Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emily Emma "
    "François Hans Isabel Jacques James Jane Javier Jean Jennifer John Jorge José Juan Julia Jürgen Klaus Laura Linda "
    "Lucía Luis Manuel Maria María Marie Mary Michael Miguel Monika Nicolas Olivia Patricia Paul Pedro Peter Philippe "
    "Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
FAMILY_NAMES = (
    "Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann Johnson "
    "Jones Lopez López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider "
    "Smith Taylor Wagner Weber Williams Wilson"
).split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io uk de fr es".split()
CARD_ISSUERS = "4 5[1-5] 2[2-7] 3[47] 35 6011 65".split()
CALLING_CODES = "1 33 34 41 43 44 49 52 54 57 61".split()
IBAN_COUNTRIES = "AT BE CH DE ES FR GB IE IT LU NL PL PT".split()

# Cue words that precede a person's name, and cue words that precede a non-PII number.
NAME_CUES = "mr mrs ms dr prof dear name contact signed herr frau monsieur madame señor señora".split()
NON_PII_CUES = (
    "version release build isbn order invoice serial model part ticket".split()
)

# Words capitalised only because they start a sentence, and suffixes of place or organisation names.
SENTENCE_STARTERS = "a after and as at but by for from if in on the then this to today when with yesterday".split()
INSTITUTIONS = "Avenue Bank City Company County Inc Institute License Ltd River Road Sea Street University".split()

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class PiiType(NamedTuple):
    """Detection rules: ``strict`` matches that pass ``check`` are always PII; ``labelers`` vote on ``loose`` matches."""

    loose: str
    labelers: Mapping[str, Labeler]
    strict: str | None = None
    check: Validator | None = None


class Gazetteers(NamedTuple):
    """Word lists used by the name labelers. The name and institution lists use hash lookups, so they can be large."""

    given_names: Sequence[str] = GIVEN_NAMES
    family_names: Sequence[str] = FAMILY_NAMES
    cues: Sequence[str] = NAME_CUES
    openers: Sequence[str] = SENTENCE_STARTERS
    institutions: Sequence[str] = INSTITUTIONS


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = digit.cast("int") * (1 + position % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), weight_digit
    )
    return _count_digits(value).between(13, 19) & (
        F.aggregate(digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved to the end, the number must be 1 modulo 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def is_ip_address(value: Column) -> Column:
    return value.rlike(
        rf"^(?:(?>{OCTET}\[?\.\]?){{3}}{OCTET}|(?:\w+:){{7}}\w+|[\w:]*::[\w:]*)$"
    )


def is_phone_number(value: Column) -> Column:
    return _count_digits(value).between(9, 15)


def _count_digits(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def _regex_alternation(entries: Iterable[str]) -> str:
    return f"(?:{'|'.join(entries) or '(?!)'})"


def _positive_labeler(pattern: str) -> Labeler:
    return lambda match: match["value"].rlike(pattern).cast("int")


def _negative_labeler(pattern: str) -> Labeler:
    return lambda match: -match["value"].rlike(pattern).cast("int")


def _validator_labeler(validator: Validator) -> Labeler:
    return lambda match: F.when(validator(match["value"]), 1).otherwise(-1)


def _context_labelers(cues: list[str]) -> dict[str, Labeler]:
    """Build two labelers: one checks the preceding three words for cues, one votes against matches inside a longer token."""

    def build_cue_pattern(words: list[str]) -> str:
        return rf"(?iU)\b{_regex_alternation(words)}(?:\W+\w+){{0,2}}\W+$"

    def label_cue(match: Column) -> Column:
        before = match["before"]
        return before.rlike(build_cue_pattern(cues)).cast("int") - before.rlike(
            build_cue_pattern(NON_PII_CUES)
        ).cast("int")

    def label_embedded(match: Column) -> Column:
        return -(
            match["before"].rlike(r"\w[./-]?\z") | match["after"].rlike(r"^[./-]?\w")
        ).cast("int")

    return {"cue": label_cue, "embedded": label_embedded}


IDENTIFIER_TYPES = {
    "email": PiiType(
        strict=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        loose=r"(?<![\w.%+-])[\w.%+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
        labelers={
            "layout": _positive_labeler(r"(?i)@|[\[(]dot[\])]|^\w+[._]\w+"),
            "domain": _positive_labeler(
                rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$"
            ),
            **_context_labelers("mail email contact write courriel correo".split()),
        },
    ),
    "ip": PiiType(
        strict=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=is_ip_address,
        loose=r"(?<![\w:])(?:(?:\p{XDigit}{1,4}::?){2,7}\p{XDigit}{1,4}|(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3})(?![\w:])",
        labelers={
            "format": _validator_labeler(is_ip_address),
            "public": _positive_labeler(
                r"^(?:[23]\p{XDigit}{3}:|(?!(?:0|10|127)\b)[0-9]+\[?\.)"
            ),
            **_context_labelers("ip address host client from".split()),
        },
    ),
    "card": PiiType(
        strict=r"[0-9](?:[\x20-]?[0-9])++",
        check=is_card_number,
        loose=r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        labelers={
            "checksum": _validator_labeler(is_card_number),
            "layout": _positive_labeler(r"^[0-9]{4}[ .-]"),
            "issuer": _positive_labeler(f"^{_regex_alternation(CARD_ISSUERS)}"),
            **_context_labelers(
                "card visa mastercard amex credit karte carte tarjeta".split()
            ),
        },
    ),
    "phone": PiiType(
        strict=r"\+[0-9][\x20().0-9-]+[0-9]",
        check=is_phone_number,
        loose=r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
        labelers={
            "length": _validator_labeler(is_phone_number),
            "layout": _positive_labeler(
                r"\([0-9]+\)|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$"
            ),
            "calling_code": _positive_labeler(
                rf"^\+{_regex_alternation(CALLING_CODES)}"
            ),
            **_context_labelers(
                "phone call tel mobile fax telefon téléphone teléfono".split()
            ),
        },
    ),
    "iban": PiiType(
        loose=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        labelers={
            "checksum": _validator_labeler(is_iban),
            "country": _positive_labeler(f"^{_regex_alternation(IBAN_COUNTRIES)}"),
            **_context_labelers("iban account konto compte cuenta".split()),
        },
    ),
    "ssn": PiiType(
        loose=r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        labelers={
            "format": _validator_labeler(
                lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$")
            ),
            **_context_labelers("ssn security".split()),
        },
    ),
}


def build_pii_types(gazetteers: Gazetteers = Gazetteers()) -> dict[str, PiiType]:
    """Return ``IDENTIFIER_TYPES`` plus names: two to four capitalised words, excluding a leading cue or sentence starter."""
    cues, starters = (
        list(map(re.escape, words)) for words in (gazetteers.cues, gazetteers.openers)
    )

    def gazetteer_labeler(entries: Sequence[str], end: int, vote: int = 1) -> Labeler:
        return lambda match: vote * F.substring_index(match["value"], " ", end).isin(
            *entries
        ).cast("int")

    name_type = PiiType(
        loose=(
            rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,20}}+(?= \p{{Lu}})(?<!\b(?iu:{_regex_alternation(cues + starters)}))"
            r"(?: \p{Lu}\p{Ll}{1,20}+){1,3}(?!\p{L})"
        ),
        labelers={
            "stutter": _negative_labeler(r"^(\S+) \1\b"),
            "given_name": gazetteer_labeler(gazetteers.given_names, end=1),
            "family_name": gazetteer_labeler(gazetteers.family_names, end=-1),
            "institution": gazetteer_labeler(gazetteers.institutions, end=-1, vote=-1),
            "addressed": lambda match: match["before"]
            .rlike(rf"(?iU)\b{_regex_alternation(cues)}[.:]? \z")
            .cast("int"),
            **_context_labelers(cues),
        },
    )
    return IDENTIFIER_TYPES | {"name": name_type}


# All other types require a marker character, so this prefilter lets most texts skip most regexes.
TYPES_WITHOUT_MARKERS = ("name",)
MARKER_PATTERN = r"[0-9@\[(:]"
