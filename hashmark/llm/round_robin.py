"""Deficit round-robin scheduling of token queues into fixed-size windows.

In each round, every queue in turn is credited its weighted share of the window's remaining
capacity, sends as many tokens as the credit covers in multiples of `granule`, and carries the rest
forward as its deficit.

Credit is linear in capacity, so multiple rounds leave the same deficits as a single round over
their combined capacity. A task can therefore compute the deficits carried over from earlier windows
and partitions without waiting for them. This only holds between windows in which a queue is
exhausted, so those few windows are simulated up front from the queue lengths.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np

# Credits are fixed-point integers with this many units per token.
_FIXED_POINT_SCALE = 1 << 32
# The credit for this many tokens fits comfortably in 64 bits.
MAX_REPLAYED_TOKENS = 1 << 23


@dataclass(frozen=True)
class Queues:
    """Per-queue scheduler state: tokens sent, deficit and share of the remaining capacity."""

    sent: Sequence[int]
    deficits: Sequence[int]
    shares: Sequence[int]
    granule: int

    def after(self, capacity: int | np.ndarray) -> "Queues":
        """Return the state after sending `capacity` more tokens, element-wise for an array."""
        sent, deficits = [], []
        for already_sent, deficit, share in zip(self.sent, self.deficits, self.shares):
            tokens, deficit = self.spend(deficit + capacity * share)
            capacity = capacity - tokens
            sent.append(already_sent + tokens)
            deficits.append(deficit)
        return Queues(sent, deficits, self.shares, self.granule)

    def spend(self, credit: int | np.ndarray) -> tuple:
        """Return the number of tokens that `credit` covers and the remaining deficit."""
        n_granules, deficit = divmod(credit, self.granule * _FIXED_POINT_SCALE)
        return n_granules * self.granule, deficit


@dataclass(frozen=True)
class Phase:
    """A run of `n_steady` steady-state windows, followed by one that exhausts a queue.

    `last_turns` lists the final window's turns as (queue, position in the queue, length, offset).
    """

    first_window: int
    n_steady: int
    queues: Queues
    steady_ends: Sequence[int]
    last_turns: Sequence[tuple[int, int, int, int]]


class RoundRobinSchedule:
    """The turns of queues with the given lengths and positive weights, until all are empty."""

    def __init__(
        self,
        lengths: Sequence[int],
        weights: Sequence[Fraction],
        window: int,
        granule: int,
    ) -> None:
        if not 1 <= granule <= window <= MAX_REPLAYED_TOKENS or window % granule:
            raise ValueError(
                f"A window must be whole granules, {MAX_REPLAYED_TOKENS} ids at most."
            )
        self.lengths = lengths
        self.weights = weights
        self.window = window
        self.phases: list[Phase] = []
        zeros = [0] * len(lengths)
        queues = Queues(zeros, zeros, self._shares(zeros), granule)
        first_window = 0
        while any(queues.shares):
            n_steady = self._steady_windows(queues)
            steady_end = queues.after(n_steady * window)
            turns, next_queues = self._fill_window(steady_end)
            self.phases.append(
                Phase(first_window, n_steady, queues, steady_end.sent, turns)
            )
            queues = next_queues
            first_window = first_window + n_steady + 1

    def _shares(self, sent: Sequence[int]) -> list[int]:
        """Divide each non-empty queue's weight by the total for it and later non-empty queues."""
        shares, suffix_weight = [0] * len(sent), 0
        for queue in reversed(range(len(sent))):
            if sent[queue] < self.lengths[queue]:
                suffix_weight += self.weights[queue]
                shares[queue] = max(
                    1, round(self.weights[queue] * _FIXED_POINT_SCALE / suffix_weight)
                )
        return shares

    def _steady_windows(self, queues: Queues) -> int:
        def exhausts_any_queue(n_windows: int) -> bool:
            sent = queues.after(n_windows * self.window).sent
            states = zip(queues.shares, sent, self.lengths)
            return any(share and n_sent >= length for share, n_sent, length in states)

        max_windows = (sum(self.lengths) - sum(queues.sent)) // self.window
        return bisect_left(range(1, max_windows + 1), True, key=exhausts_any_queue)

    def _fill_window(
        self, queues: Queues
    ) -> tuple[list[tuple[int, int, int, int]], Queues]:
        """Simulate rounds to fill one window, redistributing capacity left by exhausted queues."""
        sent = list(queues.sent)
        deficits = list(queues.deficits)
        turns = []
        capacity = self.window
        while capacity and any(shares := self._shares(sent)):
            for queue, share in enumerate(shares):
                tokens, deficits[queue] = queues.spend(
                    deficits[queue] + capacity * share
                )
                if length := min(tokens, capacity, self.lengths[queue] - sent[queue]):
                    turns.append((queue, sent[queue], length, self.window - capacity))
                    sent[queue] += length
                    capacity -= length
        return turns, replace(
            queues, sent=sent, deficits=deficits, shares=self._shares(sent)
        )

    def _steady_turns(
        self, phase: Phase, queue: int, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        def count_sent_before(window: int) -> int:
            return phase.queues.after(window * self.window).sent[queue]

        windows = range(phase.n_steady + 1)
        max_windows = MAX_REPLAYED_TOKENS // self.window
        while start < stop:
            start_window = bisect_right(windows, start, key=count_sent_before) - 1
            n_windows = min(
                bisect_left(windows, stop, start_window, key=count_sent_before)
                - start_window,
                max_windows,
            )
            initial_state = phase.queues.after(start_window * self.window)
            sent = np.array(
                initial_state.after(np.arange(n_windows + 1) * self.window).sent[
                    : queue + 1
                ]
            )
            lengths = np.diff(sent)
            window_ids = phase.first_window + start_window + np.arange(n_windows)
            turns = np.column_stack(
                [sent[queue, :-1], window_ids, lengths[:queue].sum(axis=0)]
            )
            yield turns[lengths[queue] > 0]
            start = int(sent[queue, -1])

    def turns(self, queue: int, start: int, stop: int) -> np.ndarray:
        """Return (position in the queue, window, offset) for turns covering tokens [start, stop)."""
        turn_batches = []
        for phase in self.phases:
            if (
                stop <= phase.queues.sent[queue]
                or phase.steady_ends[queue] + self.window <= start
            ):
                continue
            steady_range = max(start, phase.queues.sent[queue]), min(
                stop, phase.steady_ends[queue]
            )
            turn_batches.extend(self._steady_turns(phase, queue, *steady_range))
            turn_batches.extend(
                [[position, phase.first_window + phase.n_steady, offset]]
                for turn_queue, position, length, offset in phase.last_turns
                if turn_queue == queue and position < stop and position + length > start
            )
        return np.concatenate(turn_batches)
