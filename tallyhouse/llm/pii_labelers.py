"""PII kind definitions and the labeling functions that vote on candidates, all expressed in SQL.

A labeler takes a candidate's ``value`` and the lowercased context ``before`` and ``after`` it. It votes 1 or -1, or
abstains with 0. Patterns use possessive quantifiers and match only from the start of a character run, which avoids
quadratic backtracking and stack overflows on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from tallyhouse.functions.sql import literal
from tallyhouse.llm.arrays import let


def _regex_any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common names, street types, email providers, month names, and words that indicate non-person entities.
_GIVEN_NAMES = _regex_any_of(
    """
    Ahmed Alice Ana Andrew Anna Anthony Antonio Barbara Bob Carlos Carmen Charles Chen Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Hans Ivan James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus
    Laura Linda Lisa Lucas Luis Maria María Marie Mark Mary Matthew Michael Mohammed Olga Olivia Patricia Paul Peter
    Pierre Priya Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Wei William Yuki"""
)
_FAMILY_NAMES = _regex_any_of(
    """
    Anderson Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González Ivanov Jackson Johnson
    Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Rodríguez Rossi Sato
    Schmidt Schneider Silva Singh Smith Taylor Thompson Wang Weber Williams Wilson Zhang"""
)
_STREET_TYPES = _regex_any_of("Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St")
_MAIL_PROVIDERS = _regex_any_of(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
)
_MONTHS = _regex_any_of(
    "January February March April May June July August September October November December"
)
_NON_PERSON_WORDS = _regex_any_of(
    """
    Airport Avenue Bank Bridge Center City College Commons Company Corporation County Foundation Group Hospital Hotel
    Inc Institute Island Library License Ltd Museum Park Press Public River Road School Software Street University"""
)

# Capitalised words that can precede a name but are not part of it.
_TITLES = _regex_any_of("Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra")
_SENTENCE_STARTERS = _regex_any_of(
    "And Ask But By Call Contact Dear Email For From Hello Hi If In Meet Patient Thanks The To When With"
)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_WORD = r"\p{Lu}\p{Ll}++"

# Luhn checksum: every second digit from the right is doubled and replaced by the digit sum of the result.
_LUHN = let(
    "digits",
    f"reverse({_DIGITS})",
    """IF(length(digits) BETWEEN 13 AND 19, aggregate(sequence(1, length(digits)), 0, (total, place) -> total + CAST(
        translate(substring(digits, place, 1), '0123456789', IF(place % 2 = 0, '0246813579', '0123456789')) AS INT)
    ) % 10 = 0, false)""",
)
_MOD_97 = let(
    "code",
    "replace(concat(substring(value, 5), left(value, 4)), ' ', '')",
    """aggregate(sequence(1, length(code)), 0, (rest, place) -> (rest * IF(substring(code, place, 1) > '9', 100, 10)
        + CAST(conv(substring(code, place, 1), 36, 10) AS INT)) % 97) = 1""",
)


@dataclass(frozen=True)
class PiiKind:
    """Candidate extraction pattern and labeling rules for one kind of PII.

    ``only_if`` is a cheap SQL prefilter on the text, and ``check`` is a SQL predicate that validates a value. Valid
    candidates of a ``base`` kind are reported regardless of the votes. The remaining rules are regex patterns.
    """

    name: str
    pattern: str
    only_if: str = "has_digit"
    check: str | None = None
    base: bool = False
    usual_layout: str | None = None
    listed_start: str | None = None
    listed_end: str | None = None
    impersonal: str | None = None
    cue_before: str | None = None
    cue_after: str | None = None
    counter_cue: str = _regex_any_of(
        "build id invoice isbn order ref release section serial sku ticket tracking version"
    )


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        only_if="contains(text, '@')",
        check="true",
        base=True,
        usual_layout=r"[^@]++@.+\.[A-Za-z]{2,6}",
        listed_start=f"(?i){_GIVEN_NAMES}",
        listed_end=rf"@{_MAIL_PROVIDERS}\.[a-z.]+",
        impersonal=f"^{_regex_any_of('admin info no-?reply sales support')}@",
        cue_before=_regex_any_of("contact e-?mail mail reach write"),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=f"""value RLIKE {literal(f"^{_OCTET}(?:[.]{_OCTET}){{3}}$")}""",
        base=True,
        impersonal=r"^(?:0|127|255)\.",
        cue_before=_regex_any_of("address client host ip login server"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        check=_LUHN,
        base=True,
        usual_layout=r"[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        cue_before=_regex_any_of("amex card carte karte mastercard tarjeta visa"),
        cue_after=_regex_any_of("cvc cvv exp expires expiry"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        only_if="contains(text, '+')",
        check=f"length({_DIGITS}) BETWEEN 9 AND 15",
        base=True,
        listed_start=rf"\+{_regex_any_of('1 7 33 34 39 44 49 52 55 61 81 86 91')}[\x20(.-]",
        cue_before=_regex_any_of(
            "call cell fax mobile phone tel telefon teléfono téléphone"
        ),
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9)]\x20)(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?![\x20.-]?\d)",
        usual_layout=r"\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}",
        impersonal=rf"^\(?{_regex_any_of('800 833 844 855 866 877 888')}",
        cue_before=_regex_any_of("call cell fax mobile phone tel"),
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        check="value NOT RLIKE '^(?:000|666|9)|-00-|-0000'",
        cue_before=_regex_any_of("security ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        check=_MOD_97,
        cue_before=_regex_any_of("account bank compte cuenta iban konto transfer"),
    ),
    PiiKind(
        "birth_date",
        rf"\b(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|(?:\d\d? {_MONTHS}|{_MONTHS} \d\d?,) \d{{4}})\b",
        cue_before=_regex_any_of("birth birthday born dob geboren nacido née"),
    ),
    PiiKind(
        "address",
        rf"\b\d{{1,5}}(?: {_NAME_WORD}){{2,4}}+",
        listed_end=f" {_STREET_TYPES}",
        cue_before=_regex_any_of("address deliver live lives living resides ship"),
        cue_after=_regex_any_of("apartment apt flat suite"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?=\p{{Ll}})(?<![\p{{L}}\p{{N}}].)(?:\p{{Ll}}++(?=[ -]\p{{Lu}})(?<!\b{_TITLES}|\b{_SENTENCE_STARTERS})"
        rf"(?:[ -]{_NAME_WORD}){{1,2}}+|(?<={_TITLES}\.? .)\p{{Ll}}++)",
        only_if="true",
        listed_start=f"{_GIVEN_NAMES}[ -]",
        listed_end=rf"(?<!\p{{L}}){_FAMILY_NAMES}",
        impersonal=rf"\b{_NON_PERSON_WORDS}\b",
        cue_before=rf"(?:(?i:{_TITLES})|am|called|contact|dear|name is|name|named|patient|regards|signed)(?=\W*$)",
        cue_after=_regex_any_of("born lives said says wrote"),
        counter_cue=_regex_any_of("a an in near the"),
    ),
)


def _build_vote_sql(
    vote: int, input_sql: str, pattern: str | None, template: str = "{}"
) -> str:
    return (
        f"IF({input_sql} RLIKE {literal(template.format(pattern))}, {vote}, 0)"
        if pattern
        else "0"
    )


LABELERS: dict[str, Callable[[PiiKind], str]] = {
    "regex_check": lambda kind: f"IF({kind.check}, 1, -1)" if kind.check else "0",
    "regex_layout": lambda kind: _build_vote_sql(
        1, "value", kind.usual_layout, "^(?:{})$"
    ),
    "gazetteer_start": lambda kind: _build_vote_sql(
        1, "value", kind.listed_start, "^{}"
    ),
    "gazetteer_end": lambda kind: _build_vote_sql(1, "value", kind.listed_end, "{}$"),
    "gazetteer_impersonal": lambda kind: _build_vote_sql(-1, "value", kind.impersonal),
    "context_before": lambda kind: _build_vote_sql(
        1, "before", kind.cue_before, r"(?U)\b{}\b[^\n]{{0,20}}\z"
    ),
    "context_after": lambda kind: _build_vote_sql(
        1, "after", kind.cue_after, r"(?U)^\W{{1,3}}{}\b"
    ),
    "context_against": lambda kind: _build_vote_sql(
        -1, "before", kind.counter_cue, r"(?U)\b{}(?: no| number)?[ :#]{{1,3}}\z"
    ),
}
"""Functions that build each labeler's vote SQL for a PII kind. ``regex_check`` must come first."""
