"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each read a clause's word classes and emit classes and weights. They are
composed into one transition table, so a text takes one lookup per token. A transducer emits a *hit*
for an abusive word, scaled by the weights on that arc. A hit is *aimed* if it targets a person: as
the subject ("you are an idiot"), by direct address ("you idiot") or as the object of a harm verb.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(16)
OTHER, INSULT, THING, BOOST, INTENT, HARM, SUFFER, TARGET = SYMBOLS[:8]
LINK, OWNER, SPEAKER, NEGATION, REPORT, QUOTE, COMMA, END = SYMBOLS[8:]
# Output symbols: an abusive word, the object of an abusive verb, and a wish of harm.
HIT, VICTIM, WISH = range(16, 19)

# English lexicon by word class, including quotation marks, commas and clause terminators.
WORDS = {
    INSULT: """asshole bastard bitch brainless cretin degenerate dimwit disgusting dumb dumbass fool
        freak halfwit idiot idiotic idiots imbecile jackass loser losers lowlife moron moronic
        morons pathetic repulsive scumbag stupid subhuman vile worthless""",
    THING: "clown creep filth jerk parasite scum trash vermin",
    BOOST: "absolute bloody complete damn filthy fucking such total totally utter utterly",
    INTENT: "deserve deserves go going gonna hope i'll must shall should wanna want we'll will",
    HARM: "beat choke hang hurt kill murder punch shoot stab strangle",
    SUFFER: "die hanged killed murdered shot",
    TARGET: "he he's her him she she's them they they're u you you're yourself yourselves",
    LINK: "a all an are be get is just look really so sound to very was were",
    OWNER: "his its my our the their your",
    SPEAKER: "i i've we we've",
    NEGATION: """ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody
        nor not shouldn't wasn't weren't won't wouldn't""",
    REPORT: """accused alleged called calling claimed claims quoted replied reported said says
        shouted testified told tweeted wrote yelled""",
    QUOTE: '" “ ”',
    COMMA: ",",
    END: ". ! ? ; but however",
}
CLASSES = {
    word: symbol for symbol, words in WORDS.items() for word in words.split()
} | {"\n": END}

BOOSTED = 1.25
LITERAL = 0.1
THREAT = 1.5
AIMED = 1.5
NEGATED = 0.1
REPORTED = 0.25
# Number of following words that a negation or intent marker applies to.
SCOPE = 4

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function: (state, input) -> (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Build a transducer that feeds ``first``'s output to ``second`` and multiplies weights."""

    def step(state: tuple, symbol: int) -> Arc:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(transducer: Transducer) -> list[list[Arc]]:
    """Return the arcs of all reachable states, indexed by state id and input. The start id is 0."""
    states, table = [transducer.start], []
    state_ids = {transducer.start: 0}
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in SYMBOLS]
        for next_state, _, _ in arcs:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], output, weight)
                for next_state, output, weight in arcs
            ]
        )
    return table


def _insult_transition(before: int, symbol: int) -> Arc:
    """Emit a hit for each insult, down-weighting literal uses such as "the trash"."""
    state = symbol if symbol in (BOOST, OWNER) else OTHER
    if symbol not in (INSULT, THING):
        return state, symbol, 1.0
    if (before, symbol) == (OWNER, THING):
        return state, HIT, LITERAL
    return state, HIT, BOOSTED if before == BOOST else 1.0


def _threat_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Detect threats, which need intent and a victim: "will kill you", not "will kill the task"."""
    scope, expects_object = state
    state = _update_scope(scope, symbol, INTENT), symbol == HARM and scope > 0
    if symbol == TARGET and expects_object:
        return state, VICTIM, THREAT
    return (state, WISH, THREAT) if symbol == SUFFER and scope else (state, symbol, 1.0)


def _target_transition(is_tied: bool, symbol: int) -> Arc:
    """Up-weight hits aimed at a person, who remains the target until an unrelated content word."""
    keeps_target = is_tied and symbol in (LINK, BOOST, INTENT, NEGATION, HIT)
    state = keeps_target or symbol in (TARGET, VICTIM)
    if symbol == WISH:
        return state, HIT if is_tied else OTHER, AIMED
    return (
        state,
        symbol,
        AIMED if symbol == VICTIM or symbol == HIT and is_tied else 1.0,
    )


def _negation_transition(scope: int, symbol: int) -> Arc:
    weight = NEGATED if symbol in (HIT, VICTIM) and scope else 1.0
    return _update_scope(scope, symbol, NEGATION), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Down-weight hits in quoted or reported speech. "I said" doesn't start reported speech."""
    is_first_person, reported, quoted = state
    weight = REPORTED if symbol in (HIT, VICTIM) and (reported or quoted) else 1.0
    reported = symbol != END and (reported or symbol == REPORT and not is_first_person)
    return (symbol == SPEAKER, reported, quoted != (symbol == QUOTE)), symbol, weight


def _update_scope(scope: int, symbol: int, trigger: int) -> int:
    return (
        SCOPE
        if symbol == trigger
        else 0 if symbol in (COMMA, END) else max(scope - 1, 0)
    )


GRAMMAR = build_transition_table(
    reduce(
        compose,
        [
            Transducer(OTHER, _insult_transition),
            Transducer((0, False), _threat_transition),
            Transducer(False, _target_transition),
            Transducer(0, _negation_transition),
            Transducer((False, False, False), _reported_speech_transition),
        ],
    )
)


def find_abusive_clauses(
    tokens: Sequence[str], symbols: Sequence[int]
) -> Iterator[tuple[int, int, list[tuple[str, float]]]]:
    """Yield the start index, end index and (abusive word, weight) pairs of each clause with a hit.

    ``tokens`` must end with a newline. A newline also closes any unterminated quotation.
    """
    state, start, hits = 0, 0, []
    for i, symbol in enumerate(symbols):
        state, output, weight = GRAMMAR[state][symbol]
        if output >= HIT:
            hits.append((tokens[i - (output == VICTIM)], weight))
        elif output == END:
            if hits:
                yield start, i, hits
            state = 0 if tokens[i] == "\n" else state
            start = i + 1
            hits = []
