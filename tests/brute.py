"""Plain-Python versions of a few queries, used as brute-force references."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import regex


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def fold(text: str) -> str:
    d = unicodedata.normalize("NFD", text)
    return "".join(c for c in d if not unicodedata.category(c).startswith("M")).lower()


def words(text: str) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", fold(text)))


class UnionFind:
    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[ra] = rb


def handle_groups(users: pd.DataFrame) -> dict[str, tuple[str, int]]:
    uf = UnionFind()
    by_handle: dict[str, str] = {}
    for uid, name in zip(users.user_id, users.username):
        uf.find(("u", uid))
        if name is None:
            continue
        h = name.lower()
        if h in by_handle:
            uf.union(("u", uid), ("u", by_handle[h]))
        else:
            by_handle[h] = uid
    groups: dict = {}
    for uid in set(users.user_id):
        groups.setdefault(uf.find(("u", uid)), []).append(uid)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda i: (int(i), i))
        for m in members:
            out[m] = (smallest, len(members))
    return out


def edit_chains(posts: pd.DataFrame) -> dict[str, tuple[str, int]]:
    uf = UnionFind()
    for pid, hist in zip(posts.post_id, posts.edit_history_ids):
        ids = list(hist) if hist is not None else []
        for v in ids:
            uf.union(v, pid)
        uf.find(pid)
    created = posts.groupby("post_id").created_at.max().to_dict()
    comps: dict = {}
    for node in list(uf.parent):
        comps.setdefault(uf.find(node), set()).add(node)
    out = {}
    for members in comps.values():
        feed = [m for m in members if m in created]
        latest = max(feed, key=lambda i: (created[i], int(i)))
        for m in feed:
            out[m] = (latest, len(members))
    return out
