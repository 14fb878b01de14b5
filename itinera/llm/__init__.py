"""Text preprocessing for LLM training: filtering, deduplication, formatting and tokenisation."""

from itinera.session import pickle_module_by_value

pickle_module_by_value(__name__)
