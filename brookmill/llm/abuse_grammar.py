"""A grammar of abusive clauses, composed of insult, threat, target, negation and reported-speech transducers.

The input is a clause encoded as a sequence of word classes. Each accepting path selects one insult or threat and
accumulates a factor for each context feature that affects its severity. For example, "you idiot", "you are not an
idiot" and "they said you are an idiot" contain the same insult but get different weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from brookmill.llm.transducers import Arc, Transducer

# Word classes, plus two symbols that the grammar emits to tag the word selected by a path.
WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, CONTRAST, STOP = (
    range(11)
)
THE_INSULT, THE_THREAT = 11, 12
NUM_SYMBOLS = 13

# Context features and their default factors before training.
FACTORS = {
    "threat": 1.0,
    "intended": 2.0,
    "targeted": 2.5,
    "negated": 0.1,
    "reported": 0.25,
}
THREAT, INTENDED, TARGETED, NEGATED, REPORTED = (
    1 << bit for bit in range(len(FACTORS))
)

# Maximum number of words between a cue and the word it modifies.
CUE_SCOPE_WORDS = 3

# Seed words for each class in English, German, French and Spanish, plus clause-delimiting punctuation.
SEED_WORDS = {
    INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch depp dummkopf trottel vollidiot
        abruti connard connasse crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil pendejo""",
    HARM: """beat choke destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        étrangler frapper tuer
        golpear matar mataré""",
    INTENT: "gonna i'll shall we'll will werde werden allons vais vamos voy",
    TARGET: """you you're your yours yourself yourselves
        dein deine dich dir du euch
        te toi tu vous
        eres ti tú usted ustedes""",
    NEGATION: """ain't aren't can't didn't doesn't don't hardly isn't neither never no nor not wasn't won't wouldn't
        kein keine nicht nie niemals
        jamais ne pas
        jamás nunca""",
    REPORT: """called claimed claims quoted reported said says shouted told wrote yelled
        nannte sagte schrieb
        disait dit écrit traité
        dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
    CONTRAST: "but however aber sondern mais pero sino",
    STOP: ". ! ? ;",
}

_SELECTED_SYMBOLS = (THE_INSULT, THE_THREAT)


def build_abuse_grammar() -> Transducer:
    """Compose the five rules into a single transducer."""
    return reduce(Transducer.then, rules())


def rules() -> list[Transducer]:
    """Return the rule transducers in composition order."""
    return [
        Transducer.explore(NUM_SYMBOLS, False, _insult_rule),
        Transducer.explore(
            NUM_SYMBOLS, (False, 0), _threat_rule, lambda state: 0 if state[0] else None
        ),
        Transducer.explore(
            NUM_SYMBOLS,
            (None, 0),
            _target_rule,
            lambda state: None if state[0] == THE_THREAT else 0,
        ),
        Transducer.explore(NUM_SYMBOLS, 0, _negation_rule),
        Transducer.explore(NUM_SYMBOLS, (False, False), _reported_speech_rule),
    ]


def _insult_rule(chosen: bool, symbol: int) -> Iterator[Arc]:
    """Select at most one insult per path."""
    yield Arc(symbol, chosen)
    if symbol == INSULT and not chosen:
        yield Arc(THE_INSULT, True)


def _threat_rule(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
    """Select exactly one harm verb unless an insult is selected. A preceding intent cue increases its severity."""
    chosen, intent_scope = state
    if symbol == THE_INSULT:
        if not chosen:
            yield Arc(symbol, (True, 0))
        return
    yield Arc(
        symbol, (chosen, 0 if chosen else _update_scope(intent_scope, symbol, INTENT))
    )
    if symbol == HARM and not chosen:
        yield Arc(THE_THREAT, (True, 0), THREAT | (INTENDED if intent_scope else 0))


def _target_rule(state: tuple[int | None, int], symbol: int) -> Iterator[Arc]:
    """Detect a target on either side of the selected word. Untargeted harm ("kill the process") is not a threat."""
    pending_symbol, reach = state
    if symbol in _SELECTED_SYMBOLS:
        yield (
            Arc(symbol, (None, 0), TARGETED)
            if reach
            else Arc(symbol, (symbol, CUE_SCOPE_WORDS + 1))
        )
    elif pending_symbol is None:
        yield Arc(
            symbol,
            (None, CUE_SCOPE_WORDS + 1 if symbol == TARGET else max(0, reach - 1)),
        )
    elif symbol == TARGET and reach:
        yield Arc(symbol, (None, 0), TARGETED)
    else:
        yield Arc(symbol, (pending_symbol, max(0, reach - 1)))


def _negation_rule(reach: int, symbol: int) -> Iterator[Arc]:
    """Down-weight an insult or threat within the scope of a negation."""
    yield Arc(
        symbol,
        _update_scope(reach, symbol, NEGATION),
        NEGATED if reach and symbol in _SELECTED_SYMBOLS else 0,
    )


def _reported_speech_rule(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
    """Down-weight an insult or threat inside quotes, or between a reporting verb and the next contrast word."""
    in_report, in_quote = state
    next_state = (
        symbol == REPORT or (in_report and symbol != CONTRAST),
        in_quote != (symbol == QUOTE),
    )
    yield Arc(
        symbol,
        next_state,
        REPORTED if (in_report or in_quote) and symbol in _SELECTED_SYMBOLS else 0,
    )


def _update_scope(reach: int, symbol: int, cue: int) -> int:
    """Return the cue's remaining scope in words after reading ``symbol``. A pause or contrast ends the scope."""
    if symbol == cue:
        return CUE_SCOPE_WORDS + 1
    return 0 if symbol in (PAUSE, CONTRAST) else max(0, reach - 1)
