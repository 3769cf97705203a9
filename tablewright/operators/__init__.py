"""DataFrame operators: rows, identity, schema, constraints, mutations, audit and change folds."""
