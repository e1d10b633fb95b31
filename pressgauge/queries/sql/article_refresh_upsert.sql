SELECT * FROM latest_states
