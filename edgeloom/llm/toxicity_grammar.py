"""A weighted finite-state grammar for scoring how abusive a clause is.

Words are mapped to classes, which small transducers rewrite and tag with *patterns*: reported speech
and negation tag spans of words, insults and threats are emitted as matches, and a target tags the whole
clause. The transducers are composed into one deterministic transition table. A match's weight is its
strength times its pattern weights, which are stored outside the table so they can be learned from labels.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

WORD, INSULT, THREAT = "word", "insult", "threat"
SPEAKER, PERSON, RECEIVER, ADDRESS, OWNER, KIN, FILLER = (
    "speaker person receiver address owner kin filler".split()
)
INTENSIFIER = "intensifier"
INTENT = "intent"
URGE = "urge"
LETHAL = "lethal"
ROUGH = "rough"
NEGATOR = "negator"
DENIAL = "denial"
REPORTER = "reporter"
QUOTE = "quote"
UNQUOTE = "unquote"
PAUSE = "pause"

# Words after "you" that indicate a recipient or an opponent, as in "shoot you an email" or "beat you at chess".
RECEIVER_CONTEXTS = ("a", "an", "another", "at", "my", "our", "some", "the", "to it")
# The grammar's function words in English, German, French and Spanish. ROUGH verbs also have harmless meanings.
WORDS_BY_CLASS = {
    SPEAKER: "i we ich wir je nous yo nosotros",
    PERSON: "you yourself yourselves dich dir euch tu toi vous tú usted",
    ADDRESS: "bist eres",
    OWNER: "your dein deine",
    KIN: "family wife husband mother father son daughter child children kids face head neck throat familie kinder",
    FILLER: "all both of",
    INTENSIFIER: "absolute complete such total utter völliger sale espèce maldito",
    INTENT: "will ll shall gonna going werde werden vais allons voy vamos",
    URGE: "should go",
    LETHAL: "kill murder stab strangle töte erschlage tuer matar",
    ROUGH: "shoot hang hurt beat punch burn frapper golpear",
    NEGATOR: "not never nobody hardly nicht kein keine nie pas jamais nunca nadie",
    DENIAL: "no",
    REPORTER: (
        "said says wrote writes claimed shouted called calls quoted sagte schrieb nannte dit écrit dijo escribió"
    ),
    QUOTE: "“",
    UNQUOTE: "”",
    PAUSE: ", but aber mais pero",
}
CLASS_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_CLASS.items() for word in words.split()
}
CLASS_BY_WORD |= {f"you {words}": RECEIVER for words in RECEIVER_CONTEXTS}
CLASSES = (WORD, INSULT, RECEIVER, *WORDS_BY_CLASS)

# Prior weight of each pattern. Pattern combinations are bitmasks, with bits assigned in this order.
PATTERN_WEIGHTS = {
    "reported": 0.2,
    "negated": 0.1,
    "intensified": 1.25,
    "aimed": 2.5,
    "threat": 5.0,
    "vague": 1.0,
}
REPORTED, NEGATED, INTENSIFIED, AIMED, FULL_THREAT, VAGUE_THREAT = (
    1 << bit for bit in range(len(PATTERN_WEIGHTS))
)

# Window sizes in words: a negator's scope, and the maximum distance from a speaker, possessive or intent word
# to the next element of the pattern.
NEGATION_WINDOW = 4
SPEAKER_WINDOW = OWNER_REACH = 2
INTENT_WINDOW = 4

Arc = tuple[Hashable, str, int]


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer.

    ``arc(state, symbol)`` returns the next state, the output symbol and its pattern bitmask.
    ``final(state)`` returns the patterns that apply to the whole clause.
    """

    start: Hashable
    arc: Callable[[Hashable, str], Arc]
    final: Callable[[Hashable], int] = lambda _: 0

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def arc(states: tuple, symbol: str) -> Arc:
            first_state, intermediate, first_patterns = self.arc(states[0], symbol)
            second_state, output, second_patterns = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_patterns | second_patterns

        return Transducer(
            (self.start, other.start),
            arc,
            lambda states: self.final(states[0]) | other.final(states[1]),
        )


@dataclass(frozen=True)
class Grammar:
    """A transducer compiled to a transition table over state ids. Only arcs that emit a match have patterns."""

    arcs: list[dict[str, tuple[int, int | None]]]
    finals: list[int]

    def matches(self, clause: Iterable[tuple[str, float]]) -> list[tuple[int, float]]:
        """Return the pattern bitmask and strength of each match in a clause of ``(class, strength)`` tokens."""
        state, found = 0, []
        for symbol, strength in clause:
            state, patterns = self.arcs[state][symbol]
            if patterns is not None:
                found.append((patterns, strength))
        return [
            (patterns | self.finals[state], strength) for patterns, strength in found
        ]


def build_transducers() -> list[Transducer]:
    """Return the grammar's transducers in the order they are applied."""
    return [
        Transducer((False, None, 0), _reported_speech_arc),
        Transducer((0, False), _negation_arc),
        Transducer(False, _insult_arc),
        Transducer(0, _possession_arc),
        Transducer((False, URGE, 1, None), _threat_arc),
        Transducer((False, False), _target_arc, lambda state: AIMED * state[0]),
    ]


def build_abuse_grammar() -> Grammar:
    """Compose the transducers and compile them into a transition table."""
    transducer = functools.reduce(Transducer.then, build_transducers())
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        transitions = {}
        for symbol in CLASSES:
            next_state, output, patterns = transducer.arc(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[symbol] = state_ids[next_state], (
                patterns if output in (INSULT, THREAT) else None
            )
        arcs.append(transitions)
    return Grammar(arcs, [transducer.final(state) for state in states])


def _reported_speech_arc(state: tuple[bool, str | None, int], symbol: str) -> Arc:
    """Tag words inside quotes or after a reporting verb as reported, unless speakers are quoting themselves."""
    in_quotes, source, speaker_window = state
    patterns = REPORTED * (source == REPORTER or (in_quotes and source is None))
    if symbol == REPORTER and source is None:
        source = SPEAKER if speaker_window and not in_quotes else REPORTER
    if source is not None:
        return (False, source, 0), symbol, patterns
    speaker_window = SPEAKER_WINDOW if symbol == SPEAKER else max(speaker_window - 1, 0)
    return (
        (symbol == QUOTE or (in_quotes and symbol != UNQUOTE), None, speaker_window),
        symbol,
        patterns,
    )


def _negation_arc(state: tuple[int, bool], symbol: str) -> Arc:
    """Tag words in the window after a negator, up to a pause. Intent words and violent verbs do not shrink it.

    A "no" before a pronoun is treated as a reply, not a negation.
    """
    window, after_denial = state
    if symbol == PAUSE or (
        after_denial and symbol in (SPEAKER, PERSON, RECEIVER, OWNER)
    ):
        window = 0
    remaining = window if symbol in (INTENT, LETHAL, ROUGH) else max(window - 1, 0)
    return (
        (
            NEGATION_WINDOW if symbol in (NEGATOR, DENIAL) else remaining,
            symbol == DENIAL,
        ),
        symbol,
        NEGATED * (window > 0),
    )


def _insult_arc(primed: bool, symbol: str) -> Arc:
    """Tag an insult as intensified if it follows an intensifier or another insult."""
    return (
        symbol in (INTENSIFIER, INSULT),
        symbol,
        INTENSIFIED * (primed and symbol == INSULT),
    )


def _possession_arc(reach: int, symbol: str) -> Arc:
    """Rewrite the addressee's relatives and body parts, but not their other possessions, to ``PERSON``."""
    if reach and symbol in (KIN, WORD):
        return (
            (0, PERSON, 0)
            if symbol == KIN
            else (reach - 1, FILLER if reach > 1 else WORD, 0)
        )
    return OWNER_REACH if symbol == OWNER else max(reach - 1, 0), symbol, 0


def _threat_arc(
    state: tuple[bool, str | None, int, tuple[str, int] | None], symbol: str
) -> Arc:
    """Emit a threat when a person is the object of a violent verb.

    It is a full threat if it is a command, or if it follows an intent word and either the verb is lethal
    or the speaker is the subject.
    """
    has_speaker, mood, window, verb = state
    if verb is not None and (
        symbol == PERSON or (symbol, verb[0]) == (RECEIVER, LETHAL)
    ):
        return (has_speaker, None, 0, None), THREAT, verb[1]
    if verb is not None and symbol in (OWNER, FILLER, INSULT):
        return state, symbol, 0
    if symbol in (LETHAL, ROUGH):
        is_full_threat = mood == URGE or (
            mood == INTENT and (has_speaker or symbol == LETHAL)
        )
        return (
            (
                has_speaker,
                None,
                0,
                (symbol, FULL_THREAT if is_full_threat else VAGUE_THREAT),
            ),
            symbol,
            0,
        )
    if symbol in (INTENT, URGE, PAUSE, QUOTE):
        mood, window = (INTENT, INTENT_WINDOW) if symbol == INTENT else (URGE, 1)
    else:
        mood, window = (mood, window - 1) if window > 1 else (None, 0)
    return (has_speaker or symbol == SPEAKER, mood, window, None), symbol, 0


def _target_arc(state: tuple[bool, bool], symbol: str) -> Arc:
    """Track whether the clause addresses someone or insults something that belongs to them."""
    is_targeted, after_possessive = state
    is_targeted |= symbol in (PERSON, RECEIVER, ADDRESS, THREAT) or (
        after_possessive and symbol == INSULT
    )
    return (is_targeted, symbol == OWNER and not is_targeted), symbol, 0
