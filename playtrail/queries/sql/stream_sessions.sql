SELECT listener_id, started_at, ended_at, plays FROM $listening_sessions
