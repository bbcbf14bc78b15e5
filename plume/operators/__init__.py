"""DataFrame operators: flights, ranking, likes and pairs, graphs, communities, documents, feeds."""
