"""Topic models: latent Dirichlet allocation and non-negative matrix factorisation."""

__all__ = []
