"""Business reporting on Spark for property rentals, clinic billing and credit cards."""

__version__ = "0.1.0"
