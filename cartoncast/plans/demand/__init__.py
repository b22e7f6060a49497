"""Daily and weekly demand."""
