"""DataFrame plans of the board's jobs, from valid payments to boards and histories."""
