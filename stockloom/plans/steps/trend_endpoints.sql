SELECT sku, history[-1].stock AS latest, history[-7].stock AS base FROM trends
