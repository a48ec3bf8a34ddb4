SELECT kind, item, ni, nj, nij, n, epsilon, score FROM model
