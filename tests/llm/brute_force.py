"""Brute-force reference for computing duplicate clusters from a full edge list."""


def find_connected_components(node_ids, edges):
    """Map each node ID to its degree and the minimum ID in its connected component."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in node_ids}
