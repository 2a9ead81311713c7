"""DataFrame operators: records, endpoints, changes, mutations, graph and report operators."""
