"""Weighted grammar for scoring abusive clauses, composed of five small finite-state transducers.

A lexicon maps words to classes. Each path through the grammar selects one insult or threat in a clause
and weights it by its target and by whether it is negated or appears in reported speech.
For example, "you are an idiot" scores above "idiot", which scores above "he said idiot" and "not an idiot".
The lexicon also matches common obfuscations, such as "1d10t", "$cum", "idiooot" and "i.d.i.o.t".
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator

from perkwise.llm.transducers import Acceptor, Arc, Transducer

(
    OTHER,
    INSULT,
    HARM,
    INTENT,
    BOOSTER,
    PERSON,
    SPEAKER,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
) = "wihfbpsnrq,."
INPUT_SYMBOLS = (
    OTHER,
    INSULT,
    HARM,
    INTENT,
    BOOSTER,
    PERSON,
    SPEAKER,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
)
# Output symbols that the insult and threat transducers emit for the word a path selects.
ABUSE, THREAT = "AT"
OFFENCES = (ABUSE, THREAT)

# Common English words for each class, plus the most frequent German, French and Spanish function words.
# Insults in other languages are learned from labelled data.
CLASS_WORDS = {
    INSULT: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jerk loser losers moron "
    "morons scum scumbag stupid",
    HARM: "beat burn destroy hurt kill murder punch shoot stab strangle torture",
    INTENT: "gonna i'll let's shall should we'll will",
    BOOSTER: "absolute complete damn fucking such total utter",
    PERSON: "he her him she them they u ya you you're your yourself dich du toi tu vous eres usted",
    SPEAKER: "i i've we we've ich wir j'ai",
    NEGATOR: "ain't aren't don't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie jamais pas nunca",
    REPORT: "alleged called calls claimed claims quoted reported said says told wrote nannte sagte dit dijo",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber mais pero",
}
# Matches a word spelled out with separators, a regular word (allowing $ and @ as letters), or punctuation.
TOKEN = re.compile(r"""[\w$@](?:(?:[.*-]\w\b){3,}|[\w$@]*(?:'\w+)?)|[.!?;\n,"“”„«»]""")
SEPARATOR = re.compile("[.*_-]")
SYMBOL = re.compile("[$@]")
# Zero-width characters, which are invisible to a reader but would split a word during tokenization.
INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
# Maps digits, symbols and Cyrillic letters to the Latin letters they resemble. "1" can also stand for "l".
HOMOGLYPHS = str.maketrans("013457$@аеіорсух", "oieastsaaeiopcyx")
REPEATED_CHARS = re.compile(r"(.)\1\1+")
OBFUSCATION_HINT = re.compile(
    f"[{''.join(map(chr, HOMOGLYPHS))}]|{SEPARATOR.pattern}|{REPEATED_CHARS.pattern}"
)
STEM_LENGTHS = range(4, 9)
SCOPE_WORDS = 3
TOKEN_CACHE_SIZE = 400_000

BOOSTED = 1.5
INTENDED = 1.5
UNINTENDED = 0.25
AIMED = 2.0
DENIED = 0.1
REPORTED = 0.2


def _advance_scope(remaining: int, symbol: str, cue: str) -> int:
    """Return the number of words left in the cue's scope after ``symbol``. A pause ends the scope."""
    return (
        SCOPE_WORDS
        if symbol == cue
        else 0 if symbol == PAUSE else max(remaining - 1, 0)
    )


def _insult_arcs(boosted: bool, symbol: str) -> Iterator[Arc]:
    """Optionally tag an insult as abuse, with a higher weight after a booster or another insult."""
    if symbol == INSULT:
        yield ABUSE, True, BOOSTED if boosted else 1.0
    yield symbol, symbol in (BOOSTER, INSULT), 1.0


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    """Optionally tag a harm verb as a threat, with a much higher weight after an intent word."""
    remaining = _advance_scope(intent, symbol, INTENT)
    if symbol == HARM:
        yield THREAT, remaining, INTENDED if intent else UNINTENDED
    yield symbol, remaining, 1.0


def _negation_arcs(denial: int, symbol: str) -> Iterator[Arc]:
    """Down-weight an offence within a negator's scope. A second negator cancels the first."""
    remaining = (
        0 if denial and symbol == NEGATOR else _advance_scope(denial, symbol, NEGATOR)
    )
    yield symbol, remaining, DENIED if denial and symbol in OFFENCES else 1.0


def _reported_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight an offence inside quotation marks, or between a reporting verb and the next pause.

    First-person reports such as "I said" are still the speaker's own words, so they keep their weight.
    """
    in_report, in_quote, after_speaker = state
    starts_report = symbol == REPORT and not after_speaker
    next_state = (
        starts_report or in_report and symbol != PAUSE,
        in_quote != (symbol == QUOTE),
        symbol == SPEAKER,
    )
    yield symbol, next_state, (
        REPORTED if (in_report or in_quote) and symbol in OFFENCES else 1.0
    )


def _target_arcs(state: tuple[str | None, bool, int], symbol: str) -> Iterator[Arc]:
    """Allow one offence per path. Its target is a person mentioned shortly after it or, for insults, before it."""
    offence, targeted, scope = state
    if symbol in OFFENCES:
        if offence is None:
            yield symbol, (symbol, targeted and symbol == ABUSE, SCOPE_WORDS), 1.0
    else:
        yield symbol, (
            offence,
            targeted or symbol == PERSON and (offence is None or scope > 0),
            max(scope - 1, 0),
        ), 1.0


def _target_weight(state: tuple[str | None, bool, int]) -> float:
    """Return a state's final weight. An untargeted insult still counts, but an untargeted threat scores zero."""
    offence, targeted, _ = state
    return 0.0 if offence is None else AIMED if targeted else float(offence == ABUSE)


def build_clause_grammar() -> Acceptor:
    """Compose the five transducers into one weighted acceptor over word classes."""
    return (
        Transducer(False, _insult_arcs)
        .then(Transducer(0, _threat_arcs))
        .then(Transducer(0, _negation_arcs))
        .then(Transducer((False, False, False), _reported_arcs))
        .then(Transducer((None, False, 0), _target_arcs, _target_weight))
        .acceptor(INPUT_SYMBOLS)
    )


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and the punctuation used by the grammar."""
    cleaned = text if text.isascii() else INVISIBLE.sub("", text).replace("’", "'")
    return TOKEN.findall(cleaned.lower())


def deobfuscate_token(token: str) -> set[str]:
    """Return alternative spellings of a token by undoing homoglyphs, Unicode styling, separators and repeats.

    Numeric tokens have none. Symbols are also tried as word boundaries, as in "@name".
    """
    normalized = unicodedata.normalize("NFKC", token).lower()
    if token.isdigit() or normalized == token and not OBFUSCATION_HINT.search(token):
        return set()
    joined = SEPARATOR.sub("", normalized)
    words = (
        word for word in {joined, *SYMBOL.split(joined)} if any(map(str.isalpha, word))
    )
    spellings = {
        word.replace("1", letter).translate(HOMOGLYPHS)
        for word in words
        for letter in "il"
    }
    elongated = filter(REPEATED_CHARS.search, spellings)
    return (
        spellings
        | {
            REPEATED_CHARS.sub(repl, word)
            for word in elongated
            for repl in (r"\1", r"\1\1")
        }
    ) - {token}


def candidate_terms(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its stems followed by ``*``."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


class _Lexicon(dict):
    """Maps tokens to word classes, caching the results."""

    def __init__(self, insults: Iterable[str]):
        super().__init__()
        self._insults = frozenset(insults)
        self._listed = {
            word: symbol
            for symbol, words in CLASS_WORDS.items()
            for word in words.split()
        }
        self._listed |= dict.fromkeys(".!?;\n", STOP)

    def __missing__(self, token: str) -> str:
        if len(self) >= TOKEN_CACHE_SIZE:
            self.clear()
        symbol = self._class_of(token)
        if symbol == OTHER and (spellings := deobfuscate_token(token)):
            classes = set(map(self._class_of, spellings))
            symbol = INSULT if INSULT in classes else HARM if HARM in classes else OTHER
        self[token] = symbol
        return symbol

    def _class_of(self, word: str) -> str:
        return self._listed.get(word) or (
            OTHER if self._insults.isdisjoint(candidate_terms(word)) else INSULT
        )


class ClauseScorer:
    """Scores the clauses of a text. The words and stems in ``insults`` extend the built-in insult lexicon."""

    def __init__(self, grammar: Acceptor, insults: Iterable[str] = ()):
        self._grammar = grammar
        self._lexicon = _Lexicon(insults)

    def read(self, text: str) -> tuple[list[float], int]:
        """Return the weights of the clauses that match the grammar, and the text's token count."""
        symbols = "".join(map(self._lexicon.__getitem__, tokenize(text)))
        if INSULT not in symbols and HARM not in symbols:
            return [], len(symbols)
        # Reopen a balanced quotation in each clause it spans; an unmatched quote applies only until its clause ends.
        parts = symbols.split(QUOTE)
        parts[1:-1:2] = [part.replace(STOP, STOP + QUOTE) for part in parts[1:-1:2]]
        clauses = (
            clause
            for clause in QUOTE.join(parts).split(STOP)
            if INSULT in clause or HARM in clause
        )
        return [
            weight for weight in map(self._grammar.weigh, clauses) if weight > 0
        ], len(symbols)
