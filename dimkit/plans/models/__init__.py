"""Statistical models of prices, time to sale, brokers and demand."""
