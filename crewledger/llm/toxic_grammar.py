"""Abusive clause detection using a cascade of five weighted finite-state transducers (WFSTs).

Keyword matching cannot distinguish "you are an idiot" from "you are not an idiot", or "I will kill
you" from "kill the process". Instead, tokens are mapped to symbols and passed through a cascade::

    target -> insult -> threat -> negation -> reported speech

Each transducer consumes a symbol and returns its next state, an output symbol and a weight. The
first three rewrite the last token of a matched pattern to ``ABUSE``, and the last two down-weight
it. Weights are multiplied along the cascade. The five transducers are composed into a single
transition table, so matching costs one lookup per token.
"""

from collections.abc import Callable, Hashable
from functools import reduce

# Input symbols for words and punctuation, followed by symbols that only the transducers emit.
INPUT_SYMBOLS = range(11)
OTHER, INSULT, VIOLENCE, INTENT, PERSON, SPEAKER, NOT, SAYS, QUOTE, PAUSE, STOP = (
    INPUT_SYMBOLS
)
AIMED_INSULT, ABUSE = 11, 12

# English, German, French and Spanish lexicon for each symbol. More insults are learned from labels.
WORDS = {
    INSULT: "asshole bastard bitch clown disgusting dumb idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash worthless abschaum arschloch dummkopf trottel "
    "versager abruti connard crétin imbécile salaud estúpido gilipollas idiota imbécil",
    VIOLENCE: "beat hurt kill murder shoot stab strangle erschieße töte töten verprügle "
    "frapper tuer golpear matar",
    INTENT: "gonna i'll shall we'll will werde werden vais allons vamos voy",
    PERSON: "him her them they you you're your yourself dich dir du toi tu vous eres tú usted",
    SPEAKER: "i i'm myself ich je soy yo",
    NOT: "aren't don't isn't never no nobody not wasn't won't kein keine nicht nie jamais pas "
    "nunca",
    SAYS: "called claimed said says shouted wrote nannte sagte schrieb disait dit dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but aber mais pero",
}

# Maximum number of intervening words allowed in a pattern.
CONTEXT_WINDOW_WORDS = 3

# A transducer maps (state, symbol) to (next state, output symbol, weight). The initial state is
# None, and the state resets to None at the end of every sentence.
Transducer = Callable[[Hashable, int], tuple[Hashable, int, float]]


def decay_state(state: tuple | None, symbol: int) -> tuple | None:
    """Decrement a ``(tag, words remaining)`` state, resetting on expiry or a clause boundary."""
    if state is None or symbol in (PAUSE, STOP) or state[1] == 0:
        return None
    return state[0], state[1] - 1


def target(state: tuple | None, symbol: int) -> tuple:
    """Mark insults that follow a person reference as targeted; down-weight self-directed ones."""
    if symbol in (PERSON, SPEAKER):
        return (symbol, CONTEXT_WINDOW_WORDS), symbol, 1.0
    if symbol == INSULT and state:
        return (
            (state, AIMED_INSULT, 1.0) if state[0] == PERSON else (state, INSULT, 0.3)
        )
    return decay_state(state, symbol), symbol, 1.0


def insult(after_insult: bool | None, symbol: int) -> tuple:
    """Match insults, doubling the weight of targeted ones and boosting consecutive ones."""
    if symbol not in (INSULT, AIMED_INSULT):
        return None, symbol, 1.0
    return (
        True,
        ABUSE,
        (2.0 if symbol == AIMED_INSULT else 1.0) * (1.5 if after_insult else 1.0),
    )


def threat(state: tuple | None, symbol: int) -> tuple:
    """Match violence against a person, weighting stated intent above commands or statements.

    The person may follow the verb or appear between the intent marker and the verb.
    """
    stage = state and state[0]
    if symbol == INTENT:
        return ("announced", CONTEXT_WINDOW_WORDS), symbol, 1.0
    if symbol == PERSON and stage == "announced":
        return ("aimed", CONTEXT_WINDOW_WORDS), symbol, 1.0
    if symbol == VIOLENCE and stage == "aimed":
        return None, ABUSE, 4.0
    if symbol == VIOLENCE:
        return ("threatened" if stage == "announced" else "violent", 1), symbol, 1.0
    if symbol == PERSON and stage in ("threatened", "violent"):
        return None, ABUSE, 4.0 if stage == "threatened" else 1.0
    return decay_state(state, symbol), symbol, 1.0


def negation(state: tuple | None, symbol: int) -> tuple:
    """Down-weight abuse shortly after a negation. A double negation cancels out."""
    if symbol == NOT:
        return None if state else (NOT, CONTEXT_WINDOW_WORDS), symbol, 1.0
    if symbol == ABUSE and state:
        return state, symbol, 0.1
    return decay_state(state, symbol), symbol, 1.0


def reported_speech(state: str | None, symbol: int) -> tuple:
    """Down-weight abuse that is quoted or follows a reporting verb in the same sentence."""
    if symbol == STOP:
        return None, symbol, 1.0
    if symbol == QUOTE:
        return None if state == "quoted" else "quoted", symbol, 1.0
    if symbol == SAYS:
        return state or "reported", symbol, 1.0
    return state, symbol, 0.2 if symbol == ABUSE and state else 1.0


CASCADE = [target, insult, threat, negation, reported_speech]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first``."""

    def composed(state: tuple | None, symbol: int) -> tuple:
        first_state, second_state = state or (None, None)
        first_state, symbol, first_weight = first(first_state, symbol)
        second_state, symbol, second_weight = second(second_state, symbol)
        state = first_state, second_state
        return (
            None if state == (None, None) else state,
            symbol,
            first_weight * second_weight,
        )

    return composed


def compile_grammar() -> list[list[tuple[int, float]]]:
    """Build the transition table for the cascade's reachable states, with 0 as the initial state.

    ``table[state][symbol]`` holds the next state and the weight of the completed match (0 if none).
    """
    grammar = reduce(compose, CASCADE)
    states, state_ids, table = [None], {None: 0}, []
    for state in states:
        arcs = []
        for symbol in INPUT_SYMBOLS:
            next_state, output, weight = grammar(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append((state_ids[next_state], weight if output == ABUSE else 0.0))
        table.append(arcs)
    return table
