"""Deterministic finite-state machines that are compiled while they run.

A state is made when an input first reaches it and is followed by dictionary look-ups from then on.
Machines too large to build in full so cost only what the data at hand uses.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable


class State(dict):
    """Transitions of one state: symbol -> (next state, output)."""

    __slots__ = ("key", "machine")

    def __missing__(self, symbol):
        key, output = self.machine.step(self.key, symbol)
        found = self.machine.state(key), output
        if not self.machine.full:
            self[symbol] = found
        return found


class Machine:
    """``step(key, symbol)`` gives the next state's key and the output of that transition.

    Once there are ``most`` states, further ones are made anew each time: common input came first.
    """

    def __init__(self, start: Hashable, step: Callable[[Hashable, str], tuple[Hashable, int]], most: int = 300_000):
        self.step, self.most = step, most
        self.states: dict[Hashable, State] = {}
        self.start = self.state(start)

    @property
    def full(self) -> bool:
        return len(self.states) >= self.most

    def state(self, key: Hashable) -> State:
        found = self.states.get(key)
        if found is None:
            found = State()
            found.key, found.machine = key, self
            if not self.full:
                self.states[key] = found
        return found


class Memo(dict):
    """Results by argument; the first ``most`` are kept."""

    def __init__(self, compute: Callable, most: int = 400_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.most:
            self[key] = value
        return value
