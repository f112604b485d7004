"""Detect PII and secrets in text and generate format-preserving surrogates."""

from __future__ import annotations

import hmac
import itertools
import random
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Common given names, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "aisha alice amanda amy anna ashley barbara camille carmen catherine charlotte claire "
    "elena elizabeth emily emma fatima hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucía "
    "margaret maria marie mary michelle nancy nicole olivia patricia priya rachel rebecca sabine sandra sarah "
    "sophie susan ursula victoria",
    (
        "latin",
        "male",
    ): "ahmed alexander andreas andrew anthony antonio benjamin brian carlos charles christopher "
    "daniel david edward eric françois george hans henry jacob james jason javier john joseph josé juan kevin klaus "
    "luis matthew michael nicolas omar paul peter pierre richard robert samuel steven thomas william",
    ("cyrillic", "female"): "анна елена ирина мария наталья ольга светлана татьяна",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил сергей",
    ("greek", "female"): "γεωργία δήμητρα ελένη κατερίνα μαρία σοφία",
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος πέτρος",
}
# Honorifics, surname particles and gendered surname suffixes.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Mme",
    "Mlle",
    "Herr",
    "Frau",
    "Sr",
    "Sra",
)
PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "dos",
    "du",
    "la",
    "le",
    "ten",
    "van",
    "von",
    "zu",
)
GENDERED_SUFFIXES = (
    "ova",
    "ov",
    "ska",
    "ski",
    "ова",
    "ева",
    "ина",
    "ая",
    "ов",
    "ев",
    "ин",
    "ий",
    "ου",
    "ος",
    "ης",
)
# Context cues that identify adjacent capitalised words as a person's name.
CUES_BEFORE = (
    "name is",
    "name:",
    "dear",
    "signed by",
    "written by",
    "regards,",
    "sincerely,",
)
CUES_AFTER = ("said", "says", "wrote", "told", "replied", "was born")

_COMMON_NAMES = [
    (name, gender)
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
]
_TITLE = "|".join([*TITLES, *(f"{title.upper()}[.]" for title in TITLES)])
# Uppercase Latin, Greek, Cyrillic and Armenian letters, including accented forms.
_UPPERCASE_LETTER = (
    "["
    + "".join(filter(str.isupper, map(chr, [*range(0x590), *range(0x1E00, 0x2000)])))
    + "]"
)
_SURNAME = _UPPERCASE_LETTER + r"[^\W\d_]*(?:['-][^\W\d_]{2,})*(?<=[^\W\d_]{2})"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_NEXT_NAME_PART = (
    rf"(?:{_UPPERCASE_LETTER}\. ?){{0,3}}{_PARTICLES}(?!(?:{_TITLE})(?!\w)){_SURNAME}"
)
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-(?:[a-z]{3,8}-)?"
_PASSWORD_CUE = (
    r"""(?i:(?:[a-z]++_)*(?:password|passwd|secret|token|api_?key))["']? ?[=:] ?"""
)
_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NUMBER_END = r"(?!\w|[.-]\d)"

# Alternatives are tried in order. The group name, minus any trailing underscores, is the entity kind.
_STRUCTURED_PII_PATTERN = (
    r"(?<![.%+-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)++)"
    rf"|(?P<secret>(?:{_KEY_PREFIX})[A-Za-z0-9_-]{{16,}})"
    rf"""|{_PASSWORD_CUE}["'](?P<secret_>[^"'\n]{{6,200}})["']"""
    rf"""|{_PASSWORD_CUE}["']?(?P<secret__>[^\s"'<>]{{7,}}[^\s"'<>.,;)])"""
    r"|(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4})(?: ?[A-Z0-9]{4}){1,5}(?: ?[0-9]{1,3})?)(?!\w)"
    r"|(?P<ipv6>(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    rf"|(?=[23Ff][0-9A-Fa-f]{{3}}:)(?=[A-Fa-f:]*[0-9]){_HEX_GROUPS}::(?:{_HEX_GROUPS})?)(?!\w)"
    rf"|(?<!\d\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)"
    rf"|(?<![.+])(?P<card>[0-9]{{13,19}}|[0-9]{{4}}(?:(?:[ -][0-9]{{4}}){{3}}|[ -][0-9]{{6}}[ -][0-9]{{4,5}}))"
    rf"{_NUMBER_END}"
    rf"|(?P<national_id>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}){_NUMBER_END}"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}"
    rf"|(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|0\d(?:[ .]\d\d){{4}}){_NUMBER_END}"
)

# These kinds are replaced using a permutation of their values, so their surrogates cannot collide.
PERMUTED_KINDS = ("given_name", "initial")

_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")
# Classes of interchangeable letters: the vowels and the consonants of each script.
_LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnprstvwzqxy",
    "аеиоуыэюя",
    "бвгдзклмнпрстфхчш",
    "αεηιουω",
    "βγδθκλμνπρτφχ",
)
_PASSWORD_SYMBOLS = "!#$%&*?@^~"
# After this many collisions, assume the format's value space is nearly exhausted and generate longer surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


class Mention(NamedTuple):
    """An entity span in a text. Mentions with the same ``kind`` and ``value`` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


class Lexicon:
    """Entity patterns built from the common given names and any additional (name, gender) pairs.

    ``pools`` maps each given name to the names with the same script and gender. Names with multiple genders are
    pooled with each other.
    """

    def __init__(self, given_names: Iterable[tuple[str, str | None]] = ()) -> None:
        extra_names = [
            (name.strip(), gender)
            for name, gender in given_names
            if name and name.strip()
        ]
        genders, spellings = defaultdict(set), set()
        for name, gender in [*_COMMON_NAMES, *extra_names]:
            for spelling in (
                name[0].upper() + name[1:],
                name.capitalize(),
                name.title(),
            ):
                spellings.add(spelling)
                genders[spelling.lower()].update((gender or "").strip().lower()[:1])
        names_by_group, self.pools = defaultdict(list), {}
        for name in sorted(genders):
            script = unicodedata.name(name[0], "").partition(" ")[0]
            self.pools[name] = names_by_group[script, frozenset(genders[name])]
            self.pools[name].append(name)

        self._cycles: dict[tuple[bytes, str], str] = {}
        given_name_regex = _build_trie_regex(
            sorted({*spellings, *map(str.upper, spellings)})
        )
        cue_before, cue_after = (
            f"(?i:{'|'.join(cues)})" for cues in (CUES_BEFORE, CUES_AFTER)
        )
        self.entity = re.compile(
            rf"(?<!\w)(?:{_STRUCTURED_PII_PATTERN}"
            rf"|(?:{_TITLE})\.? (?P<name>{_NEXT_NAME_PART}(?: {_NEXT_NAME_PART}){{0,3}})"
            rf"|(?P<name_>{given_name_regex}(?: {_NEXT_NAME_PART}){{1,3}})"
            rf"|{cue_before}\s(?P<name__>{_NEXT_NAME_PART}(?: {_NEXT_NAME_PART}){{1,3}})"
            rf"|(?P<name___>{_SURNAME} {_NEXT_NAME_PART})(?= {cue_after}\b))"
        )
        self.name_part = re.compile(
            rf"(?<!\w)(?:{given_name_regex}(?!\w|['-][^\W\d_]{{2}})|{_SURNAME}|{_UPPERCASE_LETTER})"
        )
        # Prefilter that matches every text containing an entity and is simple enough for Arrow to run on whole batches.
        name_prefilter = (
            f" {_UPPERCASE_LETTER}"
            if extra_names
            else rf"(?:{given_name_regex}|{_TITLE})\.? |{cue_before}| {cue_after}"
        )
        self.hint = rf"[\p{{Nd}}@=:]|{_KEY_PREFIX}|{name_prefilter}"

    def stand_in(self, key: bytes, name: str) -> str | None:
        """Return the next name in a keyed cyclic permutation of the pool, or ``None`` if there is no alternative.

        The mapping is one-to-one and never maps a name to itself, even if a corpus uses the whole pool.
        """
        if (key, name) not in self._cycles and len(
            pool := self.pools.get(name, ())
        ) > 1:
            cycle = sorted(
                pool,
                key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
            )
            self._cycles.update(
                ((key, original), surrogate)
                for original, surrogate in itertools.pairwise([*cycle, cycle[0]])
            )
        return self._cycles.get((key, name))


def _build_trie_regex(words: list[str]) -> str:
    """Build a trie-based regex from sorted, distinct words so that matching stays fast for long lists."""
    branches = [
        (
            re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
            if first_char
            else ""
        )
        for first_char, group in itertools.groupby(words, lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(reversed(branches))})"


_DEFAULT_LEXICON = Lexicon()


def find_mentions(text: str, lexicon: Lexicon = _DEFAULT_LEXICON) -> list[Mention]:
    """Return all entity mentions, sorted by position.

    Once a full name or title identifies a word as a name, its other occurrences in the text are also matched.
    """
    mentions = []
    for match in lexicon.entity.finditer(text):
        kind = match.lastgroup.rstrip("_")
        raw_value = match[match.lastgroup]
        if kind == "name":
            mentions += _extract_name_mentions(
                list(lexicon.name_part.finditer(text, *match.span(match.lastgroup))),
                lexicon,
            )
        elif any(map(str.isalnum, raw_value)):
            mentions.append(
                Mention(
                    *match.span(match.lastgroup), kind, _canonicalize(kind, raw_value)
                )
            )
    kind_by_name = {
        mention.value: mention.kind
        for mention in mentions
        if mention.kind.endswith("_name")
    }
    if kind_by_name:
        covered_offsets = {
            offset
            for mention in mentions
            for offset in range(mention.start, mention.end)
        }
        for match in lexicon.name_part.finditer(text):
            if (
                value := match[0].lower()
            ) in kind_by_name and covered_offsets.isdisjoint(range(*match.span())):
                mentions.append(Mention(*match.span(), kind_by_name[value], value))
    return sorted(mentions)


def _extract_name_mentions(
    parts: list[re.Match], lexicon: Lexicon
) -> Iterator[Mention]:
    """Yield a mention for each part of a person's name, skipping matches that only repeat one word."""
    values = [part[0].lower() for part in parts]
    if len(values) > 1 and len(set(values)) == 1:
        return
    for index, (part, value) in enumerate(zip(parts, values)):
        if len(value) == 1:
            kind = "initial"
        elif index < len(parts) - 1 and len(lexicon.pools.get(value, ())) > 1:
            kind = "given_name"
        else:
            kind = "unlisted_name" if index == 0 and len(parts) > 1 else "family_name"
        yield Mention(*part.span(), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in _NUMERIC_KINDS:
        return re.sub(r"[^\w+]", "", raw_value)
    return raw_value if kind == "secret" else raw_value.lower()


def propose(
    key: bytes, kind: str, value: str, attempt: int, lexicon: Lexicon = _DEFAULT_LEXICON
) -> str:
    """Generate a surrogate in the same canonical form as ``value``. It cannot be reproduced without the key."""
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
    )
    extra_length = max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)

    def randomize(
        prefix_len: int = 0, suffix_len: int = 0, is_hex: bool = False
    ) -> str:
        end = len(value) - suffix_len
        middle = value[prefix_len:end]
        middle += "".join(filter(str.isalnum, middle))[-1:] * extra_length
        return (
            value[:prefix_len]
            + "".join(
                rng.choice(_replacement_alphabet(char, is_hex)) for char in middle
            )
            + value[end:]
        )

    match kind:
        case "given_name":
            return lexicon.stand_in(key, value)
        case "unlisted_name":
            # Preserve the suffix, which is the most common indicator of gender.
            return randomize(suffix_len=min(2, len(value) - 2))
        case "initial":
            cycle = sorted(
                _replacement_alphabet(value, False),
                key=lambda char: hmac.digest(key, char.encode(), "sha256"),
            )
            return cycle[cycle.index(value) - 1]
        case "family_name":
            suffix_lengths = (
                len(suffix)
                for suffix in GENDERED_SUFFIXES
                if value[2:].endswith(suffix)
            )
            return randomize(suffix_len=next(suffix_lengths, 0))
        case "email":
            return randomize(suffix_len=len(value.rpartition(".")[2]))
        case "phone":
            return randomize(prefix_len=len(re.match(r"\+[17]|\+\d\d|0?", value)[0]))
        case "card":
            return _append_luhn_digit(randomize(prefix_len=1)[:-1])
        case "iban":
            account = randomize(prefix_len=4)[4:]
            remainder = (
                int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00"))
                % 97
            )
            return f"{value[:2]}{98 - remainder:02}{account}"
        case "ipv4":
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            return ".".join(
                str(
                    rng.choice(range(256) if extra_length else octet_ranges[len(octet)])
                )
                for octet in value.split(".")
            )
        case "secret":
            prefix = re.match(f"{_KEY_PREFIX}|", value)[0] if len(value) > 16 else ""
            randomized = randomize(
                prefix_len=len(prefix), is_hex=set(value) <= set(string.hexdigits)
            )
            return "".join(
                rng.choice(_PASSWORD_SYMBOLS) if char in _PASSWORD_SYMBOLS else char
                for char in randomized
            )
        case _:
            return randomize(is_hex=kind == "ipv6")


def _replacement_alphabet(character: str, is_hex: bool) -> str:
    """Return the characters with the same script, case and class. Punctuation maps only to itself."""
    if not character.isalnum():
        return character
    for alphabet in (string.digits, *(("abcdef",) if is_hex else _LETTER_CLASSES)):
        if character.lower() in alphabet:
            return alphabet.upper() if character.isupper() else alphabet

    def classify(char: str) -> tuple[str, str]:
        return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]

    candidates = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
    return "".join(char for char in candidates if classify(char) == classify(character))


def _append_luhn_digit(digits: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return f"{digits}{-sum(digit_sums) % 10}"


def apply_original_format(raw_value: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's punctuation and casing to its surrogate."""
    if kind in _NUMERIC_KINDS:
        surrogate_chars = iter(surrogate.lstrip("+"))
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in raw_value
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    case_template = raw_value.ljust(len(surrogate), raw_value[-1])
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(case_template, surrogate)
    )
