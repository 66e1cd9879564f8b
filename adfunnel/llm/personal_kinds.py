"""PII kind definitions: patterns, validators, gazetteers and context cues.

Quantifiers in the patterns are possessive or bounded, and a run of characters is only matched from
its start, so matching takes linear time and can't overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PIIKind:
    """A PII pattern and the rules for labelling its matches. Labelers abstain on None fields."""

    name: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    usual_form: str | None = None
    known_start: str | None = None
    known_end: str | None = None
    cue: str | None = None


def regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column, min_digits: int) -> Column:
    """Return whether the value has ``min_digits`` to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        number = digit.cast("int") * (1 + index % 2)
        return F.when(number > 9, number - 9).otherwise(number)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(min_digits, 19), passes_luhn
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(value: Column) -> Column:
    """Return whether the value passes the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# Kinds detected by pattern and validator alone, without a classifier.
UNAMBIGUOUS_KINDS = (
    PIIKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PIIKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PIIKind("card", r"[0-9](?:[ -]?[0-9])++", lambda value: _is_card(value, 16)),
    PIIKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda x: F.length(_extract_digits(x)).between(8, 15),
    ),
)

# Common given and family names in several languages.
GIVEN_NAMES = regex_alternation("""
    Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Daniel David Elena
    Elizabeth Emily Emma Fatima Hans Isabel James Jane Jean Jennifer Jessica John José Joseph Juan
    Julia Karen Klaus Laura Linda Luis Maria María Marie Mark Mary Michael Mohammed Olga Patricia
    Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei William
""")
FAMILY_NAMES = regex_alternation("""
    Ali Anderson Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer Garcia García
    González Jackson Johnson Jones Khan Kim Kumar Lee Li López Martin Martínez Meyer Miller Moore
    Moreau Müller Nguyen Patel Pérez Petit Rodríguez Rossi Sánchez Schmidt Schneider Silva Singh
    Smith Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
""")
# Words that introduce a person's name.
TITLES = regex_alternation(
    "Mr Mrs Ms Mx Dr Prof Dear Contact Herr Frau Madame Monsieur Señor Señora"
)
# Street name suffixes.
STREET_TYPES = regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
# Capitalised words that indicate an organisation, place or work rather than a person.
NON_PII_WORDS = regex_alternation("""
    Agency Association Bank City College Company Corporation Department Foundation Inc Institute
    International Licence License Ltd National Public Republic School Software States The University
    Version
""")
# Words indicating that the following number or code is a technical or commercial identifier.
NON_PII_CUES = regex_alternation("""
    build checksum commit digest doi hash invoice isbn md5 order revision serial sha sha1 sha256 sku
    tracking uuid version
""")

# A capitalised word.
CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,20}+"

# Kinds whose matches are only candidates. If two match at the same position, the one listed first
# takes precedence.
AMBIGUOUS_KINDS = (
    PIIKind(
        "masked_email",
        r"[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,4}",
        usual_form=r".*[A-Za-z]{2}",
        known_end=regex_alternation("com de edu es fr gov io net org uk"),
        cue=regex_alternation("contact e-?mail mail write"),
    ),
    PIIKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _is_iban,
        known_start=regex_alternation(
            "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
        ),
        cue=regex_alternation("account bank iban konto transfer"),
    ),
    PIIKind(
        "account",
        r"[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        lambda value: _is_card(value, 13),
        known_start=regex_alternation("3[04678] 4 5[1-5] 6011"),
        cue=regex_alternation("account amex card carte karte mastercard tarjeta visa"),
    ),
    PIIKind(
        "national_id",
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        usual_form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cue=regex_alternation("id security ssn taxpayer"),
    ),
    PIIKind(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}",
        usual_form=r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9].{8,}",
        cue=regex_alternation(
            "call cell fax mobile phone tel telefon teléfono téléphone"
        ),
    ),
    PIIKind(
        "secret",
        r"(?=[\w-]{20})(?=[A-Za-z_-]{0,64}+[0-9])[\w-]++",
        usual_form=r"(?=.*[A-Fa-f])\p{XDigit}{32,}|(?=.*[A-Z])(?:[a-z]{2,4}[_-])?\p{Alnum}{20,}",
        known_start=regex_alternation("AKIA AIza gh[opsu]_ glpat- sk[_-] xox[abp]-"),
        cue=regex_alternation(
            "apikey auth bearer credential key passwd password secret token"
        ),
    ),
    PIIKind(
        "address",
        rf"[0-9]{{1,5}}(?: {CAPITALIZED_WORD}){{2,4}}",
        known_end=f" {STREET_TYPES}",
        cue=regex_alternation("address deliver live lives living resides ship"),
    ),
    PIIKind(
        "name",
        # Exclude a title, or a sentence-initial word before a given name, from the match.
        rf"(?={CAPITALIZED_WORD} \p{{Lu}})(?!{TITLES} )(?:(?={GIVEN_NAMES} )|(?!{CAPITALIZED_WORD} {GIVEN_NAMES} {CAPITALIZED_WORD}))"
        rf"{CAPITALIZED_WORD}(?: \p{{Lu}}\.)?(?: {CAPITALIZED_WORD}){{1,2}}",
        known_start=f"{GIVEN_NAMES} ",
        known_end=f" {FAMILY_NAMES}",
        cue=regex_alternation(f"{TITLES} name named regards signed sincerely"),
    ),
)
