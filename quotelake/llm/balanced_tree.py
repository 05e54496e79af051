"""An AVL tree of distinct keys, used to find the best-fit bin in logarithmic time."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key >= ``lower_bound``, or return None if there is none."""
        node, best_key = self._root, None
        while node:
            node, best_key = (
                (node.left, node.key)
                if node.key >= lower_bound
                else (node.right, best_key)
            )
        if best_key is not None:
            self._root = _delete(self._root, best_key)
        return best_key


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Any) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _delete(node.right, successor.key))


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, with a single or double rotation if unbalanced."""
    if _height(left) > _height(right) + 1:
        if _height(inner := left.right) <= _height(left.left):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(inner := right.left) <= _height(right.right):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _height(node: _Node | None) -> int:
    return node.height if node else 0
