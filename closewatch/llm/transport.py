"""Minimum-cost flow from suppliers to receivers, by successive shortest paths."""

import numpy as np


def _shortest_augmenting_path(
    costs: np.ndarray, flow: np.ndarray, supply: np.ndarray, residual: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the suppliers and receivers on a minimum-cost augmenting path, in reverse order.

    Augmenting increases the flow from supplier i to receiver i, and decreases its flow to receiver
    i + 1, if any, by the same amount.
    """
    supplier_dist = np.where(supply > 0, 0, np.inf)
    receiver_dist = np.full(len(residual), np.inf)
    supplier_pred = np.full(len(supply), -1)
    receiver_pred = np.full(len(residual), -1)
    while True:
        forward = supplier_dist[:, None] + costs
        mask = forward.min(axis=0) < receiver_dist
        if not mask.any():
            break
        receiver_dist[mask], receiver_pred[mask] = (
            forward.min(0)[mask],
            forward.argmin(0)[mask],
        )
        backward = np.where(flow > 0, receiver_dist - costs, np.inf)
        mask = backward.min(axis=1) < supplier_dist
        supplier_dist[mask], supplier_pred[mask] = (
            backward.min(1)[mask],
            backward.argmin(1)[mask],
        )

    suppliers, receivers = [], []
    receiver = np.where(residual > 0, receiver_dist, np.inf).argmin()
    while receiver >= 0:
        receivers.append(receiver)
        suppliers.append(receiver_pred[receiver])
        receiver = supplier_pred[suppliers[-1]]
    return suppliers, receivers


def _saturate_direct_edges(
    admissible: np.ndarray, flow: np.ndarray, supply: np.ndarray, residual: np.ndarray
) -> None:
    """Push remaining supply along `admissible` direct edges, up to residual capacity, in place."""
    for supplier in np.flatnonzero(supply):
        available = residual * admissible[supplier]
        pushed = np.clip(
            supply[supplier] - (available.cumsum() - available), 0, available
        )
        flow[supplier] += pushed
        supply[supplier] -= pushed.sum()
        residual -= pushed


def solve_min_cost_transport(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost supplier-by-receiver flow matrix for integer unit `costs`."""
    supply = np.array(supply, np.int64)
    residual = np.array(capacity, np.int64)
    if supply.sum() > residual.sum():
        raise ValueError(f"a capacity of {residual.sum()} cannot take {supply.sum()}")
    flow = np.zeros(costs.shape, np.int64)
    # A zero-cost flow is optimal for its value, so it is a valid initial solution.
    _saturate_direct_edges(costs == 0, flow, supply, residual)
    while supply.any():
        suppliers, receivers = _shortest_augmenting_path(costs, flow, supply, residual)
        backward_edges = suppliers[:-1], receivers[1:]
        bottleneck = min(
            supply[suppliers[-1]], residual[receivers[0]], *flow[backward_edges]
        )
        flow[suppliers, receivers] += bottleneck
        flow[backward_edges] -= bottleneck
        supply[suppliers[-1]] -= bottleneck
        residual[receivers[0]] -= bottleneck
        # Path costs never decrease, so direct edges of equal cost can be filled without a search.
        path_cost = costs[suppliers, receivers].sum() - costs[backward_edges].sum()
        _saturate_direct_edges(costs == path_cost, flow, supply, residual)
    return flow
