"""BPE merges as a lazily determinised finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if BPE keeps every adjacent pair of tokens separate
(Berglund, Martens and van der Merwe, 2024). A transducer can therefore read bytes, propose token boundaries, and
reject any hypothesis whose token would have merged with the previous one. The subset construction makes this
deterministic: a state is the set of active hypotheses, each with its pending tokens, and a transition emits
their common prefix. Later bytes can only undo merges of increasing rank, so the lookahead is bounded by the
vocabulary rather than by the input length.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

# The state and transition caches are cleared and rebuilt at this limit, which caps memory at about 35 MB.
MAX_TRANSITIONS = 80_000

# The tokens completed but not yet emitted, and the bytes of the current partial token.
Hypothesis = tuple[tuple[int, ...], bytes]


class Transducer:
    """A BPE encoder that builds states and transitions lazily, as the input reaches them.

    ``ranks`` maps each token to its id, which is also the rank of the merge that produces it.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._halves = {
            rank: _last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._states: list[tuple[Hypothesis, ...]] = []
        self._numbers: dict[tuple[Hypothesis, ...], int] = {}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._restart()

    def encode(self, piece: bytes, output: list[int]) -> None:
        """Encode one complete piece and append its token ids to ``output``."""
        output += self.finish(self.feed(0, piece, output))

    def feed(self, state: int, data: bytes, output: list[int]) -> int:
        """Consume ``data``, append the finalized token ids to ``output``, and return the new state.

        ``state`` must be the most recently returned state, or 0 at the start of a piece.
        """
        get_transition = self._transitions.get
        for byte in data:
            state, emitted = get_transition(state + byte) or self._add_transition(
                state, byte
            )
            output += emitted
        return state

    def finish(self, state: int) -> tuple[int, ...]:
        """Return the remaining token ids to emit if the piece ends in ``state``."""
        return self._states[state >> 8][-1][0]

    def _add_transition(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        hypotheses = self._states[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._restart()
            state = self._number(hypotheses)

        active, completed, suffix = [], (), bytes([byte])
        for pending, prefix in hypotheses:
            prefix += suffix
            if prefix in self._beginnings:
                active.append((pending, prefix))
            # Exactly one hypothesis can complete a token here, because the bytes read so far have a unique encoding.
            if not completed and (token := self._ranks.get(prefix)) is not None:
                if not pending or self._stay_apart(pending[-1], token):
                    completed = (*pending, token)
        active.append((completed, b""))

        if emitted := commonprefix([pending for pending, _ in active]):
            active = [(pending[len(emitted) :], prefix) for pending, prefix in active]
        transition = self._transitions[state + byte] = (
            self._number(tuple(active)),
            emitted,
        )
        return transition

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE keeps two adjacent tokens separate.

        Undo both tokens' merges in reverse order, checking whether a merge across their boundary would apply first.
        """
        rank_limit = math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Merges of equal rank apply left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or assign a state id. Ids are multiples of 256, so ``state + byte`` is a unique transition key."""
        state_id = self._numbers.setdefault(hypotheses, len(self._states) << 8)
        if state_id >> 8 == len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _restart(self) -> None:
        for table in (self._states, self._numbers, self._transitions):
            table.clear()
        self._number((((), b""),))


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ids of the two tokens that merge into ``token``, found by applying lower-rank merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if rank > ranks[token]:
            raise ValueError(
                f"Token {token!r} is not a merge of two tokens of lower rank."
            )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]
