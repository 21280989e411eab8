"""The queries by name, as the tests use them: public functions of (spark, root)."""

from __future__ import annotations

import inspect

from coursesweep.plans import content, domains, links, repairs, roster, storage

QUERIES = {}
for module in (content, domains, links, repairs, roster, storage):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            QUERIES[name] = fn

# Queries that run jobs while they are being built (the tree walk materialises its levels, stored tables are updated).
EAGER = {"content_item_paths", "content_tree_integrity", "force_completion_report", "managed_hierarchy_courses", "content_current_state", "repaired_content"}
