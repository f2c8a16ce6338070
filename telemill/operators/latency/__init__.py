"""Call latency: samples, percentiles and the expected latency model."""
