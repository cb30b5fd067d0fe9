"""Run a finite-state machine over all chunks of its input in parallel.

A chunk's state map gives the machine's exit state for each possible entry state. Map composition is
associative, so a parallel prefix scan finds the actual entry state of every chunk.
"""

import numpy as np

from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

_CHUNK_SYMBOLS = 128


def compute_entry_states(maps: np.ndarray) -> np.ndarray:
    """Return the entry state of each chunk, given one state map per row and an initial state of 0.

    Each step of the scan doubles the number of chunks that a row's map covers. A row is final once its
    map is constant, which takes only one or two steps if the state depends only on recent input.
    """
    maps = np.concatenate((np.zeros_like(maps[:1]), maps[:-1]))
    stride = 1
    while (maps != maps[:, :1]).any():
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps[:, 0]


class SmallTransducer:
    """A finite-state transducer small enough to precompute every reachable state map.

    `transitions` and `outputs` have one row per state and one column per symbol. Outputs are bytes.
    """

    def __init__(self, transitions: np.ndarray, outputs: np.ndarray) -> None:
        n_states, self._n_symbols = transitions.shape
        maps = [tuple(range(n_states))]
        map_transitions = []
        for state_map in maps:
            for next_map in map(tuple, transitions[list(state_map)].T.tolist()):
                if next_map not in maps:
                    maps.append(next_map)
                map_transitions.append(maps.index(next_map))
        self._maps = np.array(maps, np.uint8)
        # States and maps are stored as row offsets into these flattened tables.
        self._extended, self._targets = (
            np.array(map_transitions) * self._n_symbols,
            transitions.ravel() * self._n_symbols,
        )
        self._outputs = outputs.ravel().astype(np.uint8)

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output for each input symbol, starting from state 0."""
        steps = (
            np.pad(symbols, (0, -len(symbols) % _CHUNK_SYMBOLS))
            .reshape(-1, _CHUNK_SYMBOLS)
            .T.copy()
        )
        map_offsets = np.zeros(steps.shape[1], np.intp)
        for step_symbols in steps:
            map_offsets = self._extended.take(map_offsets + step_symbols)
        state_offsets = (
            compute_entry_states(self._maps[map_offsets // self._n_symbols]).astype(
                np.intp
            )
            * self._n_symbols
        )
        outputs = np.empty(steps.shape, np.uint8)
        for step_symbols, output in zip(steps, outputs):
            table_indices = state_offsets + step_symbols
            output[:], state_offsets = self._outputs.take(
                table_indices
            ), self._targets.take(table_indices)
        return outputs.T.ravel()[: len(symbols)]
