"""DataFrame-to-DataFrame operators. They do not take paths or publish output."""
