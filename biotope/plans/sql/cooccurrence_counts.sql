SELECT kind, item, ni, nj, nij, n FROM model
