SELECT post.* FROM ${cleaned_messages}
WHERE timezone('UTC', msg_time)::DATE = (SELECT timezone('UTC', max(msg_time))::DATE FROM topic_messages)
