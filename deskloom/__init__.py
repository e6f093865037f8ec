"""Label support chats with a language model and evaluate the labels on Apache Spark."""

__version__ = "0.1.0"
