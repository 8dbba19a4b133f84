"""Synthetic training data for the span model, used when the corpus has no annotations.

All values are randomly generated, not taken from real people. Hard negatives that resemble PII
(dates, versions, checksums, numbers that fail validation) are mixed in without annotations.
"""

from __future__ import annotations

import random
import re
import string

from nightrate.llm.pii.patterns import (
    Span,
    extract_digits,
    iban_remainder,
    is_card_number,
)
from nightrate.llm.pii.segments import CUES, SHAPE_WORDS

# Template syntax: <name> is a random value of that type; <alphabet length> and <alphabet min-max>
# are random characters. [[ ]] encloses the entity, and | separates alternatives within ( ).
ENTITY_TEMPLATES = {
    "email": (
        "[[<word>@<word>.(com|org|de|co.uk)]]",
        "[[<word>(.|_|-|+)(<word>|<digits 1-4>)@<word>(|<digits 1>).(|<word>.)(com|net|fr)]]",
        "(mail|write to|contact:) [[<word><digits 2>@<word>.(com|edu)]]",
        "[[<word>(|.<word>) ([at]|{at}|AT) <word> ([dot]|{dot}|DOT) (com|org|net)]]",
        "[[<word> at <word> dot (com|org|net)]]",
    ),
    "ip": (
        "(|host |from |ip: )[[<octet>.<octet>.<octet>.<octet>]]",
        "[[2001:<hex 3-4>:<hex 4>:<hex 1-4>:<hex 4>:<hex 2-4>:<hex 4>:<hex 4>]]",
        "(|server )[[(fe80|2001:db8)::<hex 4>:<hex 3-4>]]",
    ),
    "card": (
        "(||card |Visa: )[[<digits 16>]]",
        "(|card no. )[[<digits 4> <digits 4> <digits 4> <digits 4>]]",
        "[[<digits 4>-<digits 4>-<digits 4>-<digits 4>]]",
        "(|amex )[[3<digits 3> <digits 6> <digits 5>]]",
    ),
    "phone": (
        "(|call )[[(+1 |){<digits 3>} <digits 3>-<digits 4>]]",
        "(|tel. )[[+<digits 1-2> <digits 2-3> <digits 3-4> <digits 4>]]",
        "(|phone: |call us at |fax )[[<digits 3>-<digits 3>-<digits 4>]]",
        "(|mobile )[[(+<digits 11-12>|<digits 3>.<digits 3>.<digits 4>)]]",
        "(Tel.|Telefon:|phone|Mobile:|call) [[0<digits 2-4>( |/|-)<digits 6-7>]]",
        "(tel:|téléphone) [[0<digits 1> <digits 2> <digits 2> <digits 2> <digits 2>]]",
    ),
    "secret": (
        "(password|passwd|pwd|secret|token|api_key|API_KEY)(=|: | = )[[<hex 12-40>]]",
        '(password|secret|token|apikey|access_token|TOKEN)(=|: | = )"[[<hex 16-64>]]"',
        "(password|Password|Passwort|passphrase)(=|: | is )[[<Word><digits 2-4>(|!)]]",
        '(password|secret|token|secret_key)(=|: | = )("[[<mixed 10-40>]]"|[[<mixed 10-40>]])',
        "(||key )[[(AKIA|ASIA)(<capitals 16>|<base32 16>)]]",
        "(|token )[[(ghp_|glpat-|sk-|sk_live_|AIza|xoxb-<digits 11>-)<mixed 24-36>]]",
        "(|Bearer )[[eyJ<mixed 17-30>.eyJ<mixed 20-40>.<mixed 30-43>]]",
    ),
    "iban": (
        "(|IBAN |account: )[[(DE|FR|ES)00<digits 18-20>]]",
        "(|IBAN: )[[(DE|ES)00 <digits 4> <digits 4> <digits 4> <digits 4> <digits 2-4>]]",
        "[[(GB|NL)00 <capitals 4> <digits 4> <digits 4> (|<digits 4> )<digits 2>]]",
    ),
    "ssn": (
        "(|SSN |ssn: |social security number )[[<digits 3>-<digits 2>-<digits 4>]]",
        "(SSN|ssn:) [[(<digits 9>|<digits 3> <digits 2> <digits 4>)]]",
    ),
    "birthdate": (
        "(born|born on|DOB:|date of birth:|geboren am) [[<day>(/<day>/|.<day>.)19<digits 2>]]",
        "(born|DOB|birthday:) [[19<digits 2>-0<digits 1>-<digits 2>]]",
        "(born|born on|birthday is) [[(<day> <Month>|<Month> <day>,) 19<digits 2>]]",
    ),
    "address": ("(|at |lives at |to )[[<digits 1-4> <Word>(| <Word>) <Street>]]",),
    "person": (
        "(Mr|Mrs|Ms|Dr|Prof)(|.) [[<Word>(| <Word>| <capitals 1>. <Word>)]]",
        "(Herr|Frau|Mme|Monsieur|Madame|Señor|Señora) [[<Word>(| <Word>|-<Word>)]]",
        "(my name is|My name is|Name:|signed by|Regards,|Sincerely,|Dear) [[<Word> <Word>]]",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "(version |Version |v|release |<capitals 2>-<capitals 2> )"
    "<digits 1>(|.<digits 1-2>)(|.<digits 1>)",
    "(on |since |)(<day>/<day>/20<digits 2>|20<digits 2>-0<digits 1>-<digits 2>)",
    "(on |)(<day> <Month>|<Month> <day>,) (19|20)<digits 2>",
    "(in|since|{c}|page|pages <digits 2> to) <digits 1-4>",
    "(|order |invoice no. |id=|#)<digits 5-20>",
    "(|order )(<digits 16>|<digits 4> <digits 4> <digits 4> <digits 4>)",
    "(|$|€)<digits 1-3>(,<digits 3>|.<digits 2>|%| <word>| <Word>|th|:<digits 2>)",
    "<digits 1-4> <digits 1-4> <digits 1-4>(| <digits 1-4>)",
    "<numbers>",
    "(|<word>: |<Word> )<numbers>",
    "(|-)<digits 1-3>.<digits 5-16>",
    "<digits 4>(-|/)<digits 2-4>",
    "(<octet>.|)<octet>.(3|4|9)<digits 2>.<octet>",
    "ISBN 978-<digits 1>-<digits 3>-<digits 5>-<digits 1>",
    "(commit |sha1 |md5: |checksum=|)<hex 7-40>",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "(<word><digits 1-2>|<capitals 1-3><digits 1-3>|<word>=<digits 1-3>|<capitals 16-24>)",
    "(@<word>|<word> @ <digits 2>|https://<word>.com/<word>/<digits 3>|the dot <word>)",
    "(the |a |)<cue>( |. |, | of the | is )<word>",
    "(The|A) <cue>. <Word> <word>",
    "(|<word>_)(key|token|name|secret)(=|: | = )(<word>|<Word>|<digits 1-3>|<word>.<word>{<word>})",
    '(key|token|name)(=|: | = )"<word>(|_<word>|<digits 1>)"',
)

_ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "capitals": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits * 2,
}
_CUE_WORDS = " ".join(CUES.values()).split()
_STOP_WORDS = "the of and to a in is at on for with by de la der und".split()


def generate_annotated_lines(
    n_lines: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate lines of filler text with up to three entities or hard negatives, some adjacent."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, variants in ENTITY_TEMPLATES.items()
        for template in variants
    ]
    templates += [(None, template) for template in HARD_NEGATIVE_TEMPLATES]
    lines = []
    for _ in range(n_lines):
        text = _random_filler(rng, rng.randrange(4))
        spans = []
        for kind, template in rng.choices(templates, k=rng.randint(1, 3)):
            prefix, value, suffix = _render_template(rng, kind, template)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + suffix
                + _random_separator(rng)
                + _random_filler(rng, rng.choice((0, 1, 2, 5)))
            )
        lines.append((text.rstrip(), spans))
    return lines


def _render_template(
    rng: random.Random, kind: str | None, template: str
) -> tuple[str, str, str]:
    """Render a template with random values and return (prefix, entity, suffix)."""
    while choice := re.search(r"\(([^()]*)\)", template):
        template = (
            template[: choice.start()]
            + rng.choice(choice[1].split("|"))
            + template[choice.end() :]
        )
    # Parentheses are reserved for alternatives, so templates write literal ones as braces.
    template = template.replace("{", "(").replace("}", ")")
    while True:
        text = re.sub(
            r"<([^<>]+)>", lambda match: _fill_placeholder(rng, match[1]), template
        )
        prefix, value, suffix = re.split(r"\[\[|\]\]", text) if kind else ("", text, "")
        if kind not in ("card", None) or is_card_number(extract_digits(value)) == (
            kind == "card"
        ):
            break
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return prefix, value, suffix


def _fill_placeholder(rng: random.Random, placeholder: str) -> str:
    match placeholder.split():
        case [alphabet, length_spec]:
            min_length, _, max_length = length_spec.partition("-")
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[alphabet], k=length))
        case ["numbers"]:
            # In a long enough table row, some run of digits passes the Luhn check by chance.
            limit = 10 ** rng.choice((2, 3, 3, 5))
            return " ".join(
                str(rng.randrange(limit)) for _ in range(rng.randint(8, 14))
            )
        case ["octet"]:
            return str(rng.randrange(256))
        case ["day"]:
            return str(rng.randint(1, 28))
        case ["Month"]:
            return rng.choice(SHAPE_WORDS["N"].split()).title()
        case ["Street"]:
            return rng.choice(SHAPE_WORDS["S"].split()).title()
        case ["cue"]:
            return rng.choice(_CUE_WORDS)
        case ["Word"]:
            return _word(rng).title()
        case ["word"]:
            return _word(rng)
    raise ValueError(f"unknown slot <{placeholder}>")


def _word(rng: random.Random) -> str:
    n_syllables = rng.randint(2, 4)
    return "".join(
        rng.choice("bcfghlnprstv") + rng.choice("aeiou") for _ in range(n_syllables)
    )


def _random_separator(rng: random.Random) -> str:
    return rng.choices((" ", ", ", ". ", "; ", " | ", "*** "), (30, 4, 4, 1, 1, 1))[0]


def _random_filler(rng: random.Random, n_words: int) -> str:
    text = ""
    for _ in range(n_words):
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else _word(rng)
        text += word.title() if text.endswith(". ") or rng.random() < 0.08 else word
        text += _random_separator(rng)
    return text
