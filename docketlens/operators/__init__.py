"""DataFrame-to-DataFrame operators of the batch and speed layers."""
