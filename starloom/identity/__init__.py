"""Customer identity resolution: link related customer ids and build one golden record per person."""
