"""In-memory connected components for the graph edges within a single task."""

from __future__ import annotations

import numpy as np


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component.

    Node IDs range from 0 to ``n_nodes`` - 1, and the ``(src, dst)`` edges are undirected.
    """
    root = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return root
